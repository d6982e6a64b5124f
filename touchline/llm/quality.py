"""Quality of documents: a text classifier joined with what is known about their sites.

Logistic regressions for poor quality and for toxicity, fitted on a bounded sample of labelled
documents, give each text's evidence.
Grouped sums of that evidence over all documents then estimate the share of acceptable
documents of each host and of each of its paths by empirical Bayes: a path is shrunk towards
its host and a host towards the whole corpus, the more so the fewer documents it has. A
document's posterior combines its own evidence with its path's share as the prior.

A document is acceptable when its quality label is 1 and it is not toxic. The host is the
``source``; its language section (``source/lang``) is the path.
"""

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import documents_table, staged
from touchline.llm.words import mix64, text_buffers, text_slices, word_hashes

#: The most labelled documents that the classifier is fitted on.
LABELLED_SAMPLE = 10_000
TERM_BITS = 18
TERMS = 1 << TERM_BITS
TELLING_TERMS = 600
#: Lengths in bytes of the word beginnings that count as terms, next to whole words.
STEMS = (4, 5, 6)
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*+<=>@^_{}~\\", b"|", b"!?", b"0123456789", b"\n", b",.;:'\"()-")
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _number
#: Bytes as the terms see them: A-Z as a-z, and punctuation as white space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b",.;:!?'\"()[]-")] = 32


def _surface(column, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters and of words said twice in a row, and the text's length."""
    data, offsets = text_buffers(column)
    size = np.diff(offsets)
    out = np.zeros((len(size), 2 * len(_CLASSES) + 5))
    kinds = len(_CLASSES) + 1
    kind = _CLASS_OF[data]
    kind += np.repeat(np.arange(len(size)) * kinds, size)
    share = np.bincount(kind, minlength=len(size) * kinds).reshape(-1, kinds)[:, :-1] / np.maximum(size, 1)[:, None]
    out[:, : kinds - 1], out[:, kinds - 1 : 2 * kinds - 2] = share, np.sqrt(share)
    count = np.diff(first)
    again = np.concatenate([[0], np.cumsum(np.diff(words, prepend=-1) == 0)])[first]
    out[:, -5] = np.diff(again) / np.maximum(count, 1)
    out[:, -4] = np.sqrt(out[:, -5])
    out[:, -3] = np.log1p(count) / 5
    out[:, -2] = np.minimum(size / np.maximum(count, 1), 40) / 10
    out[:, -1] = 1
    return out


def _terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and the first of each text, with one term a word and one for each of its stems.

    Stems let inflected and compound forms of a word count together.
    """
    data, offsets = text_buffers(column)
    data = _PLAIN[data]
    plain = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    words, first, begin, end = word_hashes(plain, spans=True)
    terms = np.full((len(words), 1 + len(STEMS)), -1, dtype=np.int64)
    shift = np.uint64(64 - TERM_BITS)
    terms[:, 0] = words >> shift
    for column, size in enumerate(STEMS, 1):
        long = np.flatnonzero(end - begin >= size)
        stem = np.full(len(long), size, dtype=np.uint64)
        for i in range(size):
            stem = (stem << np.uint64(8)) | data[begin[long] + i]
        terms[long, column] = mix64(stem) >> shift
    return terms, first


def _measured(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, the first of each text, and the texts' surface."""
    terms, first = _terms(texts)
    return terms, first, _surface(texts, terms[:, 0], first)


def _distinct(terms: np.ndarray, first: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and column; ``columns`` maps terms to columns or -1."""
    found = np.where(terms >= 0, columns[terms], -1)
    word, place = np.nonzero(found >= 0)
    text = np.searchsorted(first, word, side="right") - 1
    return np.divmod(np.unique(text * TERMS + found[word, place]), TERMS)


class _Detector:
    """Ridge logistic regression for one fault, on surface shares and the presence of telling terms."""

    def __init__(self, parts: list, faulty: np.ndarray):
        self.columns = self._telling(parts, faulty)
        x = np.vstack([self._features(*_measured(part)) for part in parts])
        self.weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 0.3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (faulty - p) - penalty * self.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            self.weights += step * min(1, 4 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 1e-6:
                break

    @staticmethod
    def _telling(parts: list, faulty: np.ndarray) -> np.ndarray:
        """Columns for the terms whose presence differs most between sound and faulty texts."""
        seen, seen_faulty, at = np.zeros(TERMS), np.zeros(TERMS), 0
        for part in parts:
            text, term = _distinct(*_terms(part), np.arange(TERMS))
            seen += np.bincount(term, minlength=TERMS)
            seen_faulty += np.bincount(term, weights=faulty[at + text], minlength=TERMS)
            at += len(part)
        rate = faulty.mean()
        surprise = np.abs(seen_faulty - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
        best = np.argsort(-surprise, kind="stable")[:TELLING_TERMS]
        best = best[(surprise[best] > 4) & (seen[best] >= 5)]
        every = np.full(TERMS, -1, dtype=np.int64)
        every[best] = np.arange(len(best))
        return every

    def _features(self, terms: np.ndarray, first: np.ndarray, surface: np.ndarray) -> np.ndarray:
        present = np.zeros((len(surface), int(self.columns.max()) + 1))
        if present.shape[1]:
            present[_distinct(terms, first, self.columns)] = 1
        return np.hstack([surface, present])

    def log_odds(self, terms: np.ndarray, first: np.ndarray, surface: np.ndarray) -> np.ndarray:
        return np.clip(self._features(terms, first, surface) @ self.weights, -30, 30)


class Classifier:
    """Finds acceptable texts: those free of each fault, such as poor quality or toxicity.

    ``faults`` has a boolean array for each fault. One that none or all of the texts have
    cannot be learned and is left out; with no other, all texts are acceptable.
    """

    def __init__(self, texts, faults: list[np.ndarray]):
        parts = [part.column(0) for part in text_slices(pa.table({"text": texts}).to_batches(), 0)]
        faults = [fault.astype(np.float64) for fault in faults if 0 < fault.sum() < len(fault)]
        self.detectors = [_Detector(parts, fault) for fault in faults]
        self.rate = float(np.clip(1 - np.max(faults, axis=0).mean() if faults else 1, 0.01, 0.99))

    def evidence(self, texts) -> np.ndarray:
        """Log odds of each text being acceptable beyond the sample's own odds."""
        if not self.detectors:
            return np.zeros(len(texts))
        measured = _measured(texts)
        # With independent faults, 1 / P(acceptable) is the product of 1 + odds over the faults.
        inverse = np.prod([1 + np.exp(d.log_odds(*measured)) for d in self.detectors], axis=0)
        return -np.log(np.maximum(inverse - 1, 1e-13)) - np.log(self.rate / (1 - self.rate))


def fit(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> Classifier:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by their id's hash.

    One task fits it, so that the driver gets the finished weights and no texts.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(
        F.col("doc_id").alias("id"), (F.col("quality") != 1).alias("poor"), (F.coalesce("toxic", F.lit(0)) != 0).alias("toxic")
    ).orderBy(F.xxhash64("id"), "id", "poor", "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def run(batches):
        batches = list(batches)
        text, poor, toxic = (pa.chunked_array([b[i] for b in batches], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.bool_())))
        model = Classifier(text, [poor.to_numpy(), toxic.to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    fitted = rows.select(F.col("text").cast("string"), "poor", "toxic").repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(fitted["model"])) if fitted else Classifier(pa.array([], pa.string()), [])


def _site(docs: DataFrame) -> DataFrame:
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.withColumns({"__host": host, "__path": F.concat_ws("/", host, F.coalesce(F.col("lang").cast("string"), F.lit("")))})


def _evidence_column(model: Classifier):
    @F.arrow_udf("double")
    def evidence(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        parts = [model.evidence(part.column(0)) for part in text_slices([batch], 0)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return evidence(F.col("text").cast("string"))


def _strength(between: float, noise: float, mean: float) -> float:
    """How many documents a prior counts for, from the spread between groups (moments)."""
    spread = max(between - noise, 1e-6)
    return float(np.clip(mean * (1 - mean) / spread - 1, 1, 1e6))


def site_priors(scored: DataFrame) -> DataFrame:
    """``__host, __path, prior``: each path's shrunken share of acceptable documents."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")]
    paths = staged(scored.groupBy("__host", "__path").agg(*sums), "path-sums")
    hosts = paths.groupBy("__host").agg(F.sum("n").alias("hn"), F.sum("s").alias("hs"), F.sum("q").alias("hq"))
    joined = paths.join(hosts, "__host")
    n, s, q = hosts.agg(F.sum("hn"), F.sum("hs"), F.sum("hq")).first()
    n = n or 1
    mean = float(np.clip((s or 0) / n, 0.01, 0.99))
    host = F.col("hs") / F.col("hn")
    path = F.col("s") / F.col("n")
    between, noise = hosts.agg(F.sum(F.col("hn") * (host - mean) ** 2) / n, F.sum(F.col("hq") / F.col("hn") - host**2) / n).first()
    path_between, path_noise = joined.agg(F.sum(F.col("n") * (path - host) ** 2) / n, F.sum(F.col("q") / F.col("n") - path**2) / n).first()
    k_host = _strength(between or 0, noise or 0, mean)
    k_path = _strength(path_between or 0, path_noise or 0, mean)
    host_share = (F.col("hs") + k_host * mean) / (F.col("hn") + k_host)
    share = (F.col("s") + k_path * host_share) / (F.col("n") + k_path)
    return joined.select("__host", "__path", F.least(F.greatest(share, F.lit(0.01)), F.lit(0.99)).alias("prior"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents with the further columns ``evidence, prior, posterior, kept``.

    ``kept`` is whether the posterior is at least a half. Null and empty texts are judged by
    their length like any other; null sources and languages form groups of their own. Where the
    labels show no fault, or nothing else, the evidence is 0 and every document is kept. Rows that repeat are
    judged alike. Columns of ``docs`` that bear one of the four names are replaced.
    """
    model = fit(docs, labels)
    docs = _site(docs.drop("evidence", "prior", "posterior", "kept"))
    evidence = _evidence_column(model)
    start = float(np.log(model.rate / (1 - model.rate)))
    scored = docs.select("__host", "__path", (1 / (1 + F.exp(-(evidence + start)))).alias("p"))
    priors = staged(site_priors(scored), "site-priors")
    rows = docs.withColumn("evidence", evidence).join(priors, ["__host", "__path"])
    posterior = 1 / (1 + F.exp(-(F.col("evidence") + F.log(F.col("prior") / (1 - F.col("prior"))))))
    return rows.withColumn("posterior", posterior).withColumn("kept", F.col("posterior") >= 0.5).drop("__host", "__path")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's evidence, site prior and posterior, and whether it is kept."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge(documents_table(spark, tables_dir), labels).select("doc_id", "evidence", "prior", "posterior", "kept")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    own = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("__row"))
    return judge(own, labels).where("kept").select("__row.*")
