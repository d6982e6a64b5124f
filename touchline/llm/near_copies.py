"""Near copies: documents whose sets of five-word shingles are at least 80 % alike.

1. Every text gets a signature of 32 minimum hashes of 16 bits (b-bit minwise hashing). Texts
   with equal shingle sets become one node.
2. A multi-index Hamming join finds all nodes whose signatures differ in at most 15 places. By
   the pigeonhole principle, one of 8 chunks of 4 hashes then has at most one error, so nodes
   meet under each chunk with each one of its hashes left out. (Two sets that are 80 % alike
   differ in 16 or more places about once in ten thousand times, at 85 % twice in a million.)
3. Connected candidates are compared by their full shingle sets, and the links that hold
   are connected into the final groups.

Words are runs of bytes other than white space, with A-Z as a-z. A text with one to four
words has its whole sequence as its one shingle. A null, empty or blank text has none and is
alone. Repeated rows are linked like any copies. Extra columns are ignored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.groups import connect, deal_cells, linked_in_cells
from touchline.llm.shared import documents_table, staged
from touchline.llm.words import mix64, text_slices, window_hashes, window_starts, word_hashes

SHINGLE, HASHES, CHUNKS, ERRORS = 5, 32, 8, 15
ALIKE = 80  # hundredths of the union that two sets must share
SIGNATURE_BLOCK, TEXT_BLOCK = 4096, 512
_FACTORS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK_COLUMNS = [f"c{i}" for i in range(CHUNKS)]


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in turn, and the n + 1 borders between texts."""
    words, first = word_hashes(texts, lower=True)
    shingles = window_hashes(words, SHINGLE)[window_starts(first, SHINGLE)]
    count = np.diff(first)
    ends = np.cumsum(np.maximum(count - SHINGLE + 1, 0))
    sets = []
    for i, (n, end) in enumerate(zip(count.tolist(), ends.tolist())):
        if n >= SHINGLE:
            sets.append(np.unique(shingles[end - n + SHINGLE - 1 : end]))
        else:
            sets.append(window_hashes(words[first[i] : first[i + 1]], n, seed=n) if n else np.zeros(0, np.uint64))
    borders = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), borders


def _node_ids(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, equal for equal sets (0 for the empty set)."""
    sums = np.zeros(len(sets) + 1, dtype=np.uint64)
    np.cumsum(mix64(sets), out=sums[1:])
    return mix64(sums[borders[1:]] - sums[borders[:-1]]).view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id, body`` (hash of the text), ``n_shingles, node`` and the signature's chunks."""

    def run(batches):
        for batch in text_slices(batches, 2):
            sets, borders = shingle_sets(batch.column(2))
            full = np.diff(borders) > 0
            marks = np.zeros((len(full), HASHES), dtype=np.uint16)
            for k, factor in enumerate(_FACTORS if full.any() else ()):
                marks[full, k] = np.minimum.reduceat(sets * factor, borders[:-1][full]) >> np.uint64(48)
            chunks = marks.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(borders)), pa.array(_node_ids(sets, borders)), *(pa.array(np.ascontiguousarray(c)) for c in chunks.T)],
                names=["doc_id", "body", "n_shingles", "node", *_CHUNK_COLUMNS],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("body"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, body long, n_shingles long, node long, " + ", ".join(f"{c} long" for c in _CHUNK_COLUMNS))


def _near_signatures(table: pa.Table, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell whose signatures differ in at most ``ERRORS`` places."""
    marks = np.stack([table[c].to_numpy() for c in _CHUNK_COLUMNS], axis=1).view(np.uint16)
    side = table["side"].to_numpy()
    found, step, at = [], 1, np.arange(len(cell) - 1)
    while len(at := at[at + step < len(cell)]):
        at = at[cell[at] == cell[at + step]]
        meet = at[(side[at] == 2) | (side[at] != side[at + step])]
        near = meet[(marks[meet] != marks[meet + step]).sum(axis=1) <= ERRORS]
        found.append((near, near + step))
        step += 1
    a, b = zip(*found) if found else ((), ())
    return np.concatenate(a or [np.zeros(0, int)]), np.concatenate(b or [np.zeros(0, int)])


def candidate_links(nodes: DataFrame, block: int = SIGNATURE_BLOCK) -> DataFrame:
    """The multi-index Hamming join: links ``a``, ``b`` that connect all near signatures."""
    keys = [
        F.xxhash64(F.lit(4 * i + j), F.col(c).bitwiseAND(F.lit(_mask(j))))
        for i, c in enumerate(_CHUNK_COLUMNS) for j in range(4)
    ]
    rows = nodes.select("node", *_CHUNK_COLUMNS, F.explode(F.array(*keys)).alias("key"))
    return linked_in_cells(deal_cells(rows, "key", "node", block).drop("key"), "node", _near_signatures)


def _mask(place: int) -> int:
    """All bits of a chunk but those of one hash, as a signed 64-bit number."""
    return int(np.uint64(0xFFFFFFFFFFFFFFFF ^ (0xFFFF << 16 * place)).view(np.int64))


def _alike_texts(alike: int, table: pa.Table, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell whose full shingle sets are alike."""
    sets, borders = shingle_sets(table["text"])
    side, size = table["side"].to_numpy(), np.diff(borders)
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for low, high in zip(starts, [*starts[1:], len(cell)]):
        if high - low < 2:
            continue
        _, local = np.unique(sets[borders[low] : borders[high]], return_inverse=True)
        cuts, here = borders[low:high] - borders[low], np.zeros(len(local) + 1, dtype=bool)
        within = side[low] == 2  # a block that meets itself: each row meets the later ones
        for i in range(high - low - within):
            if side[low + i] == 1:
                continue
            rest = i + 1 if within else 0
            mine = local[cuts[i] : cuts[i] + size[low + i]]
            here[mine] = True
            common = np.add.reduceat(here[local[cuts[rest] :]], cuts[rest:] - cuts[rest], dtype=np.int64)
            here[mine] = False
            union = size[low + i] + size[low + rest : high] - common
            good = np.flatnonzero((100 * common >= alike * union) & (side[low + rest : high] > 0))
            found.append((np.full(len(good), low + i), low + rest + good))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def group_near_copies(docs: DataFrame, alike: int = ALIKE, signature_block: int = SIGNATURE_BLOCK, text_block: int = TEXT_BLOCK) -> DataFrame:
    """``doc_id, body, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id that links lead to; the row with that id is kept. Up to
    ``signature_block`` signatures or ``text_block`` texts are compared in one place; larger
    groups are dealt out so that every two of their members still meet.
    """
    signed = staged(sign(docs), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), *(F.min(c).alias(c) for c in _CHUNK_COLUMNS))
    nodes = staged(nodes, "nodes")
    near = staged(connect(candidate_links(nodes, signature_block)), "candidates")
    near = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    near = staged(near.join(nodes.select("node", "first_id"), "node"), "compared")
    asked = deal_cells(near, "root", "node", text_block).select("first_id", "node", "cell", "side")
    texts = docs.select("doc_id", F.col("text").cast("string")).join(asked, F.col("doc_id").eqNullSafe(F.col("first_id")))
    links = linked_in_cells(texts.select("node", "cell", "side", "text"), "node", partial(_alike_texts, alike))
    alike = staged(connect(links), "alike")
    rooted = nodes.select("node", "first_id").join(alike, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(lowest, "root").select("node", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "body", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "body", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, at least 85 % alike."""
    return group_near_copies(documents_table(spark, tables_dir), alike=85).drop("body")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    kept = group_near_copies(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("body").alias("__body")).distinct()
    rows = docs.withColumn("__text", F.xxhash64(F.col("text").cast("string")))
    same = rows["doc_id"].eqNullSafe(kept["__id"]) & (rows["__text"] == kept["__body"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text"]).drop("__text")
