"""Exact copies: a new batch of texts against an immutable snapshot of earlier ones.

The snapshot's SHA-256 digests are dealt into buckets that are bounded on both sides, the
snapshot's and the batch's, and each bucket gets a static binary-fuse filter. A new batch is first grouped by digest, so its own
copies meet in partial aggregates; each distinct digest is then screened by its bucket's
filter. Digests that the filter has not seen are new; the others join the snapshot's exact
digests. The bytes of all copies found are compared with those of the copy that stays.

Odd rows: a null text counts as the empty text; the empty text is a text like any other; a
null id sorts below every other id. Rows that repeat id and text count one by one in the
group's size and share one decision. Extra columns are ignored.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import fuse
from touchline.llm.shared import documents_table, staged, text_or_empty

KEYS_PER_BUCKET = 50_000
FILTER_SCHEMA = "bucket long, seed int, segment long, segments long, prints binary"


def digests(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and binary SHA-256 ``digest`` of each text."""
    return texts.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")
    )


def group_digests(rows: DataFrame) -> DataFrame:
    """One row per digest: the largest id and the number of rows."""
    return rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _keys(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint64)[::4]


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A binary-fuse filter for each bucket of the snapshot's distinct digests."""

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *fuse.build(_keys(rows["digest"])))], columns=names)

    names = ["bucket", "seed", "segment", "segments", "prints"]
    return snapshot.select("digest", _bucket(buckets)).groupBy("bucket").applyInPandas(one, FILTER_SCHEMA)


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The batch's distinct digests with ``seen``: whether the snapshot may hold them."""

    def one(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="bucket")
        if len(rows) and len(found):
            f = found.iloc[0]
            return rows.assign(seen=fuse.contains(_keys(rows["digest"]), f.seed, f.segment, f.segments, f.prints))
        return rows.assign(seen=False)

    schema = "digest binary, keep_id long, size long, seen boolean"
    return (
        batch.select("digest", "keep_id", "size", _bucket(buckets)).groupBy("bucket")
        .cogroup(filters.groupBy("bucket")).applyInPandas(one, schema)
    )


def match_snapshot(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Groups of equal digests over both sides, from each side's grouped digests.

    Returns ``digest, keep_id, size``: the largest id of both sides and the rows of both.
    """
    buckets = max(1, math.ceil(max(snapshot.count(), batch.count()) / KEYS_PER_BUCKET))
    filters = staged(build_filters(snapshot, buckets), "fuse-filters")
    screened = staged(screen(batch, filters, buckets), "screened")
    known = snapshot.select("digest", F.col("keep_id").alias("old_id"), F.col("size").alias("old_size"))
    met = screened.where("seen").join(known, "digest", "left").select(
        "digest", F.greatest("keep_id", "old_id").alias("keep_id"),
        (F.col("size") + F.coalesce("old_size", F.lit(0))).alias("size"), F.col("old_size").isNotNull().alias("both"),
    )
    met = staged(met, "met")
    old = snapshot.join(met.where("both").select("digest"), "digest", "left_anti")
    fresh = screened.where(~F.col("seen"))
    columns = ["digest", "keep_id", "size"]
    return fresh.select(columns).unionByName(met.select(columns)).unionByName(old.select(columns))


def check_bytes(texts: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Compare the bytes of every copy with the copy that stays; raise if any differ."""
    rows = texts.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("body"),
        F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest"),
    )
    copies = staged(rows.join(groups.where("size > 1").select("digest", "keep_id"), "digest"), "copies")
    stays = copies.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.first("body").alias("kept"))
    differ = copies.join(staged(stays, "kept-copies"), "digest").where(F.col("body") != F.col("kept"))
    if not differ.isEmpty():
        raise ValueError("two different texts share a SHA-256 digest")


def find_copies(batch: DataFrame, snapshot: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of both tables: id, the id that stays, group size and digest.

    Of equal texts the row with the largest id stays, on whichever side it is.
    """
    new, old = (staged(digests(t, id_col, text_col), "digests") for t in (batch, snapshot))
    groups = staged(
        match_snapshot(staged(group_digests(new), "batch-groups"), staged(group_digests(old), "snapshot-groups")),
        "copy-groups",
    )
    check_bytes(batch.select(id_col, text_col).unionByName(snapshot.select(id_col, text_col)), groups, id_col, text_col)
    return new.unionByName(old).join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def split_deliveries(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Later and earlier documents: those above the middle of the id range, and the rest."""
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    middle = ((low or 0) + (high or 0)) // 2
    later = F.coalesce(F.col(id_col) > middle, F.lit(False))
    return docs.where(later), docs.where(~later)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays; the later half arrives upon the earlier."""
    return find_copies(*split_deliveries(documents_table(spark, tables_dir)))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each distinct text, with all its columns."""
    found = find_copies(*split_deliveries(docs)).where("kept")
    keys = found.select(F.col("doc_id").alias("__id"), F.unhex("text_sha256").alias("__digest")).distinct()
    rows = docs.withColumn("__digest", F.unhex(F.sha2(text_or_empty(), 256)))
    same = rows["doc_id"].eqNullSafe(keys["__id"]) & (rows["__digest"] == keys["__digest"])
    return rows.join(keys, same, "left_semi").dropDuplicates(["doc_id", "__digest"]).drop("__digest")
