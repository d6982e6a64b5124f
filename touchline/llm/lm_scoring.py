"""Cross-entropy difference of documents between a target and a background language model.

After Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are
bigram models over one shared vocabulary, so their losses are comparable word by word. They hold
exact counts of every distinct word and word pair, so they grow with the corpus and stay
distributed. With counts ``c``, the word ``b`` after the word ``a`` has the probability

    (c(a, b) + CONTEXT_PRIOR * p(b)) / (c(a) + CONTEXT_PRIOR)

where ``p(b)`` is its smoothed share of all words. The logarithm of this is a sum of a term of each
word and a term of each pair. So a text's loss is the sum of the terms of its words and pairs.

Texts are taken in slices. Each slice sends its distinct words and pairs, with their counts in the
slice, to the buckets they belong to. A bucket adds up the counts of all slices and answers each of
them in the order it was asked, so that keys are shuffled once, and no key more than once a slice. The
counts of the most frequent words and pairs, which nearly every slice needs, are broadcast instead.

The border between texts counts as a word: it comes before a text's first word and after its last.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import documents_table, staged
from touchline.llm.words import mix64, text_slices, word_hashes

#: A word or pair is frequent when it makes up this share of all words, so at most ``2**21`` are.
FREQUENT_SHARE = 1 / (1 << 20)
#: Pseudo-counts: for all words after a word together, and for each word.
CONTEXT_PRIOR, WORD_PRIOR = 64.0, 0.5
#: Bytes of text in a slice, and words of the corpus for each bucket of counts.
SLICE_BYTES, WORDS_PER_BUCKET = 1 << 23, 1 << 22
BORDER = np.uint64(0x5851F42D4C957F2D)
_BEFORE = np.uint64(0xD6E8FEB86659FD93)
#: Kinds of loss: in the target model for texts in its corpus and for others, and in the background model.
LOSSES = ("held_out", "target", "background")


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed, after their size in bytes. Their first bytes come together, then their second ones, as high bytes are much alike."""
    data = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, codec="lz4_raw", asbytes=True)


def unpacked(parts: list[bytes], kind=np.int64) -> np.ndarray:
    """The numbers of all parts, one after another."""
    found = [np.zeros(0, kind)]
    for part in parts:
        data = pa.decompress(part[8:], decompressed_size=int.from_bytes(part[:8]), codec="lz4_raw")
        found.append(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel())
    return np.concatenate(found)


def good_documents(labels: DataFrame) -> DataFrame:
    """``good_id``: the documents labelled as good and not as toxic, which are the target."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("good_id")).distinct()


def _mark_target(rows: DataFrame, good: DataFrame) -> DataFrame:
    """``rows`` with the column ``in_target``. Both sides grow with the corpus, so partitions are merged."""
    met = rows.join(good.hint("merge"), F.col("doc_id") == F.col("good_id"), "left")
    return met.withColumn("in_target", F.col("good_id").isNotNull()).drop("good_id")


def slice_texts(docs: DataFrame) -> DataFrame:
    """One row for each slice of texts: ``slice, doc_ids, n_words, length, vocabulary, places``.

    ``n_words`` has the words in each text and ``length`` all words, with a border after each text
    that has any. ``places`` tells where in the sorted ``vocabulary`` each of them is.
    """

    def run(batches):
        for batch in text_slices(batches, 1, SLICE_BYTES):
            hashes, first = word_hashes(batch.column(1), lower=True)
            n = np.diff(first)
            vocabulary, places = np.unique(np.insert(hashes, first[1:][n > 0], BORDER), return_inverse=True)
            yield pa.RecordBatch.from_pydict(
                {"doc_ids": pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), batch.column(0)), "n_words": [n],
                 "length": [len(places)], "vocabulary": [packed(vocabulary)], "places": [packed(places)]}
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.mapInArrow(run, "doc_ids array<long>, n_words array<long>, length long, vocabulary binary, places binary")
    return rows.withColumn("slice", F.monotonically_increasing_id())


class Slice:
    """A slice's distinct words and pairs in order, and where in them each word, and its pair with the word before it, is."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids, self.n_words = row.column("doc_ids")[0].values, row.column("n_words")[0].values.to_numpy()
        self.text = np.repeat(np.arange(len(self.n_words)), self.n_words + (self.n_words > 0))
        self.words, self.word_at = unpacked(row.column("vocabulary").to_pylist(), np.uint64), unpacked(row.column("places").to_pylist())
        words = self.words[self.word_at]
        self.pairs, one, self.pair_at = np.unique(mix64(np.roll(words, 1) * _BEFORE + words), return_index=True, return_inverse=True)
        self.second = self.word_at[one]  # where in the words each pair's second word is


def count_words(slices: DataFrame, good: DataFrame, total: int, frequent_share: float) -> DataFrame:
    """How often the words and pairs of each slice occur in the target and in all texts.

    Each row answers a slice for one bucket of its sorted words (``of_words``) or pairs, with 0 for
    frequent ones. Rows without a ``slice`` have the bucket's frequent ``keys`` with their counts, its
    number of distinct keys, and of all their occurrences in the target.
    """
    bits = max(total // WORDS_PER_BUCKET, 1).bit_length()
    least = max(total * frequent_share, 1)
    question = pa.schema({"slice": pa.int64(), "of_words": pa.bool_(), "bucket": pa.int32(), **dict.fromkeys(("keys", "target", "total"), pa.binary())})
    reply = pa.schema([*question, ("n_keys", pa.int64()), ("n_target", pa.int64())])

    def ask(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            part, asked = Slice(row), []
            in_target = np.zeros(len(part.n_words), dtype=bool)
            in_target[row.column("marks")[0].as_py() or []] = True
            in_target = in_target[part.text]
            for of_words, keys, at in ((True, part.words, part.word_at), (False, part.pairs, part.pair_at)):
                counts = [np.bincount(a, minlength=len(keys)) for a in (at[in_target], at)]
                ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), side="right")
                for bucket, (start, end) in enumerate(zip([0, *ends], ends)):
                    if start < end:
                        blocks = {c: packed(a[start:end]) for c, a in zip(("keys", "target", "total"), (keys, *counts))}
                        asked.append({"slice": row.column("slice")[0].as_py(), "of_words": of_words, "bucket": bucket, **blocks})
            if asked:
                yield pa.RecordBatch.from_pylist(asked, question)

    def answer(asked: pa.Table) -> pa.Table:
        keys = [unpacked([k], np.uint64) for k in asked.column("keys").to_pylist()]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = [np.bincount(at, unpacked(asked.column(c).to_pylist()), len(found)).astype(np.int64) for c in ("target", "total")]
        often = counts[1] >= least
        rare = [np.where(often, 0, c) for c in counts]
        key = {c: asked.column(c)[0].as_py() for c in ("of_words", "bucket")}
        rows = [{**key, "keys": packed(found[often]), "target": packed(counts[0][often]), "total": packed(counts[1][often]),
                 "n_keys": len(found), "n_target": int(counts[0].sum())}]
        ends = np.cumsum([len(k) for k in keys])
        for name, start, end in zip(asked.column("slice").to_pylist(), [0, *ends], ends):
            rows.append({**key, "slice": name, "target": packed(rare[0][at[start:end]]), "total": packed(rare[1][at[start:end]])})
        return pa.Table.from_pylist(rows, reply)

    texts = slices.select(F.col("slice").alias("marked"), F.posexplode("doc_ids").alias("place", "doc_id"))
    marks = _mark_target(texts, good).where("in_target").groupBy("marked").agg(F.collect_list("place").alias("marks"))
    marked = slices.join(staged(marks, "target-texts"), F.col("slice") == F.col("marked"), "left").drop("marked")
    columns = "slice long, of_words boolean, bucket int, keys binary, target binary, total binary"
    return marked.mapInArrow(ask, columns).groupBy("of_words", "bucket").applyInArrow(answer, f"{columns}, n_keys long, n_target long")


def text_losses(slices: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """``doc_id, n_words`` and the three ``LOSSES`` of every text, each the sum over its words.

    The background's counts are scaled to the size of the target corpus, so that smoothing weighs
    the same in both. Held out, and in the background, an occurrence is scored as if it had not been
    counted, so a text does not look familiar for being part of the model's corpus.
    """
    buckets = counts.where("slice IS NULL").toArrow()
    of_words = buckets.filter(buckets.column("of_words"))
    vocabulary, target = (pc.sum(of_words.column(c)).as_py() or 0 for c in ("n_keys", "n_target"))
    target, total = max(target, 1), max(total, 1)
    frequent = unpacked(buckets.column("keys").to_pylist(), np.uint64)
    order = np.argsort(frequent)
    frequent = [frequent[order], *(unpacked(buckets.column(c).to_pylist())[order] for c in ("target", "total"))]
    shared = slices.sparkSession.sparkContext.broadcast(frequent)  # about 50 MB at most

    def run(row: pa.Table, answers: pa.Table) -> pa.Table:
        part, (frequent, *often) = Slice(row), shared.value
        answers = answers.sort_by("bucket")

        def looked_up(of_words: bool, keys: np.ndarray) -> dict[str, np.ndarray]:
            rows = answers.filter(pc.equal(answers.column("of_words"), of_words))
            found = {c: unpacked(rows.column(c).to_pylist()) for c in ("target", "total")}
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                known = frequent[place] == keys
                for column, values in zip(found.values(), often):
                    column[known] = values[place[known]]
            return found

        words, pairs = looked_up(True, part.words), looked_up(False, part.pairs)

        def loss(column: str, left_out: int, unit: float) -> np.ndarray:
            word, pair = (np.maximum(c[column] - left_out, 0) * unit for c in (words, pairs))
            share = (word + WORD_PRIOR) / (target + WORD_PRIOR * vocabulary)
            of_word = np.log(word / CONTEXT_PRIOR + 1) - np.log(share)
            of_pair = -np.log1p(pair / (share[part.second] * CONTEXT_PRIOR))
            return np.bincount(part.text, of_word[part.word_at] + of_pair[part.pair_at], len(part.n_words))

        losses = (loss("target", 1, 1.0), loss("target", 0, 1.0), loss("total", 1, target / total))
        return pa.table([part.doc_ids, part.n_words, *losses], names=["doc_id", "n_words", *LOSSES])

    answers = counts.where("slice IS NOT NULL").select("slice", "of_words", "bucket", "target", "total")
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        run, "doc_id long, n_words long, held_out double, target double, background double"
    )


def score(docs: DataFrame, labels: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Mean loss per word under both models and their difference, for every document.

    Returns ``doc_id, n_words, target_loss, background_loss, score``. A low ``score`` means that
    a text is more like the good documents than like the rest. The border after a text counts in
    the mean as one word. Texts without words (null, empty, blank) have 0 words and null losses.
    Rows that repeat are scored alike. Extra columns are ignored. The share from which a word or
    pair is frequent changes how it is looked up, not its loss.
    """
    good = staged(good_documents(labels), "good-documents")
    slices = staged(slice_texts(docs), "text-slices")
    total = slices.agg(F.sum("length")).first()[0] or 0
    counts = staged(count_words(slices, good, total, frequent_share), "word-counts")
    both = _mark_target(text_losses(slices, counts, total), good)
    mean = {c: F.when(F.col("n_words") > 0, F.col(c) / (F.col("n_words") + 1)) for c in LOSSES}
    return both.select(
        "doc_id", "n_words", F.when(F.col("in_target"), mean["held_out"]).otherwise(mean["target"]).alias("target_loss"),
        mean["background"].alias("background_loss"),
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by how much more it resembles the good labelled documents."""
    return score(documents_table(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
