"""Removal of passages that occur more than once anywhere in a corpus.

A word goes if one of the 35-word windows covering it starts at a second place as well. The
windows are found with a de Bruijn graph of the corpus that keeps about one edge in nine:

1. Edges are 19-word k-mers whose smallest word pair comes first or last (closed syncmers).
   The choice depends on the k-mer alone, and every 35-word window holds at least one.
2. Counting edges with their surroundings, up to the edges next to them, tells which are
   repeated and which of those lie inside a nonbranching path: whoever passes them comes
   from the same words and goes on to the same words. Only repeated edges join back to the
   places they came from.
3. A window with an edge that occurs once is unique. One whose edges are all inside paths is
   repeated, as the path is. The rest, at the ends and forks of paths, are verified by the
   windows' own 128-bit hashes at their source coordinates.

Words are runs of bytes other than white space, taken as they are. Texts with fewer than 35
words, null and empty ones lose nothing. Rows that repeat id and text count as two places,
so their long texts go. Extra columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import documents_table, staged
from touchline.llm.words import Powers, mix64, text_slices, window_hashes, window_starts, word_hashes

WINDOW, EDGE, PAIR = 35, 19, 2
_POWERS = Powers(np.uint64(0xC2B2AE3D27D4EB4F))


class _Edges:
    """The sampled k-mers of a column of texts, in order."""

    def __init__(self, texts):
        self.words, self.first = word_hashes(texts)
        pairs = window_hashes(self.words, PAIR)
        starts = window_starts(self.first, EDGE)
        span = EDGE - PAIR + 1  # word pairs in a k-mer
        low, width = pairs, 1
        while width * 2 <= span:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if len(starts):
            least = np.minimum(low[starts], low[starts + span - width])
            starts = starts[(pairs[starts] == least) | (pairs[starts + span - 1] == least)]
        self.at = starts
        self.text = np.searchsorted(self.first, starts, side="right") - 1
        self.place = starts - self.first[self.text]
        up, self.down = _POWERS.upto(len(self.words) + 1)
        self.sums = np.zeros(len(self.words) + 1, dtype=np.uint64)
        np.cumsum(self.words * up[: len(self.words)], out=self.sums[1:])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``."""
        return mix64((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64)).view(np.int64)

    def surroundings(self) -> pa.Array:
        """Hash from each edge's predecessor to its successor; null at a text's ends."""
        out = np.zeros(len(self.at), dtype=np.int64)
        inner = np.zeros(len(self.at), dtype=bool)
        if len(self.at) > 2:
            inner[1:-1] = self.text[:-2] == self.text[2:]
            i = np.flatnonzero(inner)
            out[i] = self.span(self.at[i - 1], self.at[i + 1] + EDGE)
        return pa.array(out, mask=~inner)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.xxhash64(F.col("doc_id"), text).alias("row"), F.col("doc_id").cast("long"), text.alias("text"))


def repeated_edges(docs: DataFrame) -> DataFrame:
    """``row, marks``: for each text its repeated edges, as twice the place plus ``inside``."""

    def run(batches):
        for batch in text_slices(batches):
            edges = _Edges(batch.column(1))
            rows = batch.column(0).to_numpy()[edges.text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(edges.place), pa.array(edges.span(edges.at, edges.at + EDGE)), edges.surroundings()],
                names=["row", "place", "edge", "around"],
            )

    edges = docs.select("row", "text").mapInArrow(run, "row long, place long, edge long, around long")
    inside = (F.count("around") == F.count(F.lit(1))) & (F.min("around") == F.max("around"))
    graph = edges.groupBy("edge").agg(F.count(F.lit(1)).alias("n"), F.coalesce(inside, F.lit(False)).alias("inside")).where("n > 1")
    graph = staged(graph.select("edge", F.col("inside").cast("int").alias("inside")), "edges")
    return edges.select("row", "place", "edge").join(graph, "edge").groupBy("row").agg(
        F.collect_set(F.col("place") * 2 + F.col("inside")).alias("marks")
    )


def _judge_windows(edges: _Edges, i: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of text i's windows that are repeated, and of those still to be verified."""
    low, high = np.searchsorted(edges.text, [i, i + 1])
    place = edges.place[low:high]
    n = int(edges.first[i + 1] - edges.first[i]) - WINDOW + 1
    kind = np.zeros(len(place), dtype=np.int64)  # 0 occurs once, 1 repeated, 2 inside a path
    kind[np.searchsorted(place, marks >> 1)] = 1 + (marks & 1)
    starts = np.arange(n)
    a, b = np.searchsorted(place, starts), np.searchsorted(place, starts + WINDOW - EDGE, side="right")
    below = lambda k: np.concatenate([[0], np.cumsum(kind < k)])
    once, forked = (sums[b] - sums[a] for sums in (below(1), below(2)))
    return starts[forked == 0], starts[(once == 0) & (forked > 0)]


def _cut(text: str | None, repeated: np.ndarray) -> tuple[str | None, int, int]:
    """The text without the windows at ``repeated``, how many words it had and how many went.

    Only the bytes from a passage's first word to its last go; the white space around it stays.
    """
    if not len(repeated):
        return text, len((text or "").encode().split()), 0
    _, _, begin, end = word_hashes(pa.array([text], pa.string()), spans=True)
    cover = np.zeros(len(begin) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    gone = np.cumsum(cover)[:-1] > 0
    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    data = text.encode()
    stays = zip([0, *end[turns[1::2] - 1]], [*begin[turns[::2]], len(data)])
    return b"".join(data[a:b] for a, b in stays).decode(), len(begin), int(gone.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    ``row`` is the hash of id and text; ``kept_text`` is the text without its repeated passages
    and otherwise as it was, with its line breaks and indentation. A null text stays null.
    """
    docs = _keyed(docs)
    marks = repeated_edges(docs).withColumnRenamed("row", "__row")

    def settle(batches):
        for batch in text_slices(batches, 2):
            edges, out = _Edges(batch.column(2)), []
            other = window_hashes(mix64(edges.words), WINDOW, seed=3) if batch.column(3).null_count < len(batch) else None
            for i, (text, found) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3))):
                sure, open_ = np.zeros(0, int), np.zeros(0, int)
                if found.is_valid and edges.first[i + 1] - edges.first[i] >= WINDOW:
                    sure, open_ = _judge_windows(edges, i, np.sort(found.values.to_numpy()))
                if len(open_):
                    at = edges.first[i] + open_
                    windows = np.stack([open_, edges.span(at, at + WINDOW), other[at].view(np.int64)], axis=1)
                    out.append((text, None, None, sure.astype("<i4").tobytes(), windows.ravel()))
                else:
                    out.append((*_cut(text, sure), None, None))
            columns = list(zip(*out))
            types = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["row", "doc_id", "text", "n_words", "n_removed", "sure", "windows"],
            )

    rows = docs.join(marks, F.col("row") == F.col("__row"), "left").select("row", "doc_id", "text", "marks")
    settled = staged(
        rows.mapInArrow(settle, "row long, doc_id long, text string, n_words long, n_removed long, sure binary, windows array<long>"), "settled"
    )
    done = settled.where("windows IS NULL").select("row", "doc_id", "n_words", "n_removed", F.col("text").alias("kept_text"))

    unsure = settled.where("windows IS NOT NULL")
    window = F.explode(F.sequence(F.lit(0), F.size("windows") - 1, F.lit(3)))
    places = unsure.select("row", "windows", window.alias("i")).select(
        "row", *(F.expr(f"windows[i + {k}]").alias(c) for k, c in enumerate(("start", "h1", "h2")))
    )
    again = staged(places.groupBy("h1", "h2").count().where("count > 1").drop("count"), "repeated-windows")
    verified = places.join(again, ["h1", "h2"]).groupBy("row").agg(F.collect_set("start").alias("more")).withColumnRenamed("row", "__row")

    def finish(batches):
        for batch in text_slices(batches, 2):
            out = []
            for text, sure, more in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4)):
                more = more.values.to_numpy() if more.is_valid else np.zeros(0, int)
                out.append(_cut(text, np.concatenate([np.frombuffer(sure, "<i4"), more]).astype(np.int64)))
            kept, words, removed = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(words), pa.array(removed), pa.array(kept)],
                names=["row", "doc_id", "n_words", "n_removed", "kept_text"],
            )

    rest = unsure.join(verified, F.col("row") == F.col("__row"), "left").select("row", "doc_id", "text", "sure", "more")
    return done.unionByName(rest.mapInArrow(finish, "row long, doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of words, how many go, and a digest of the words that stay, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeats(documents_table(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` counted anew where some were.

    Every row stays, also one of which no word is left. Rows without repeats stay as they are.
    """
    kept = remove_repeats(docs).select(F.col("row").alias("__row"), "n_removed", "kept_text").dropDuplicates(["__row"])
    kept = kept.select("__row", F.col("kept_text").alias("__kept"), (F.col("n_removed") > 0).alias("__cut"))
    rows = docs.withColumn("__key", F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))).drop("text")
    new = {"text": F.col("__kept"), "n_chars": F.when(F.col("__cut"), F.length("__kept").cast("long")).otherwise(F.col("n_chars"))}
    return rows.join(kept, F.col("__key") == F.col("__row")).select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
