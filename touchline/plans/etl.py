"""Tweet ETL jobs: load, capped load, refresh, append, upsert and quarantine.

Each job reads capture lines, curates them with ``curate_tweets`` and writes to a
store path given by the caller. Writes happen on the executors; nothing is collected
except the bounded list of partitions an upsert touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.natural import natural_key
from touchline.operators.curate import PROVENANCE_COLUMNS, curate_tweets, reject_lines
from touchline.operators.topk import top_k
from touchline.schemas import ANALYSIS_COLUMNS, CURATED_COLUMNS, CURATED_TWEET
from touchline.sources.capture import eligible_file
from touchline.sources.staging import stage
from touchline.sources.store import append_store, overwrite_store, read_store, store_exists

# Default number of capture files a capped load takes.
DEFAULT_FILE_CAP = 2285


def load_tweet_store(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Curate every eligible capture file and replace the store with the result.

    Running it again, or after a failed run, leaves the same rows. A failed write
    raises. Returns the store read back.
    """
    overwrite_store(curate_tweets(lines), store)
    return read_store(spark, store)


def taken_files(lines: DataFrame, n: int = DEFAULT_FILE_CAP) -> DataFrame:
    """The first ``n`` eligible files in natural file-name order, numbered 1..n.

    Distinct names are reduced to the ``n`` smallest keys by a top-k plan, so only
    ``n`` names per task ever meet.
    """
    names = lines.select("file_name").where(eligible_file(F.col("file_name"))).distinct()
    order = [natural_key(F.col("file_name")), F.col("file_name")]
    return top_k(names, n, order).select("file_name", F.col("position").cast("int"))


def capped_load(
    spark: SparkSession, lines: DataFrame, store: str, n: int = DEFAULT_FILE_CAP
) -> DataFrame:
    """Replace the store with the tweets of the first ``n`` files; report each file taken.

    Returns ``file_name, position, tweets`` with 0 tweets for a taken file that gave
    none.
    """
    taken = taken_files(lines, n)
    names = taken.select("file_name")
    kept_lines = lines.join(names, "file_name", "left_semi")
    curated = stage(curate_tweets(kept_lines, carry=["file_name"]))
    overwrite_store(curated.select(*CURATED_COLUMNS), store)
    per_file = curated.groupBy("file_name").agg(F.count(F.lit(1)).alias("tweets"))
    return (
        taken.join(per_file, "file_name", "left")
        .select("file_name", "position", F.coalesce(F.col("tweets"), F.lit(0)).alias("tweets"))
        .orderBy("position")
    )


def refresh_store_twice(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Replace the store twice with the same tweets; read back the analysis columns."""
    curated = stage(curate_tweets(lines))
    overwrite_store(curated, store)
    overwrite_store(curated, store)
    return read_store(spark, store, ANALYSIS_COLUMNS)


def append_batches(spark: SparkSession, batches, store: str) -> DataFrame:
    """Append each batch of curated tweets to the store; read back the analysis columns."""
    for batch in batches:
        append_store(batch, store)
    return read_store(spark, store, ANALYSIS_COLUMNS)


# --- upsert -----------------------------------------------------------------------


def _latest_delivery_key():
    return F.struct(
        F.col("arrived_at"), natural_key(F.col("file_name")), F.col("file_name"), F.col("line_no")
    )


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per tweet_id: the delivery with the greatest (arrived_at, file, line_no).

    Files compare in natural order. Merging is one ``max_by`` aggregation with partial
    aggregation on each task, so the redeliveries of an id (however many copies) leave
    each task as one row and meet once, without a window over every delivery.
    """
    both = existing.unionByName(incoming).where(F.col("tweet_id").isNotNull())
    row = F.struct(*[F.col(c) for c in CURATED_COLUMNS + PROVENANCE_COLUMNS])
    latest = both.groupBy("tweet_id").agg(F.max_by(row, _latest_delivery_key()).alias("_r"))
    return latest.select(*[F.col("_r." + c).alias(c) for c in CURATED_COLUMNS + PROVENANCE_COLUMNS])


# Snowflake tweet ids carry their creation time in milliseconds above bit 22, so a
# merge of new capture files mostly touches recent days. Ids that are not snowflakes
# fall into this many hash buckets instead.
UPSERT_HASH_BUCKETS = 64
_MS_PER_DAY = 86_400_000


def upsert_partition(tweet_id: F.Column) -> F.Column:
    """The upsert store partition of a tweet id: 'd<day>' for snowflake ids, else 'h<bucket>'.

    Ids from before snowflakes are short numbers; they would all be of day 0, so they are
    spread over the buckets too.

    It depends only on the id, so every delivery of a tweet lands in one partition.
    """
    numeric = F.when(tweet_id.rlike("^[0-9]{1,19}$"), tweet_id.try_cast("long"))
    day = F.floor(F.shiftright(numeric, 22) / F.lit(_MS_PER_DAY))
    bucket = F.pmod(F.xxhash64(tweet_id), F.lit(UPSERT_HASH_BUCKETS))
    return F.coalesce(
        F.when(day > 0, F.concat(F.lit("d"), day.cast("string"))), F.concat(F.lit("h"), bucket.cast("string"))
    )


UPSERT_TWEET = T.StructType(
    [
        *CURATED_TWEET.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("part_key", T.StringType()),
    ]
)


def _upsert_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an upsert store, or of its prepared merge; none if it was never written."""
    if not store_exists(spark, path):
        return spark.createDataFrame([], UPSERT_TWEET)
    return spark.read.schema(UPSERT_TWEET).parquet(path)


def read_upsert_store(spark: SparkSession, store: str, with_provenance: bool = False) -> DataFrame:
    """The current rows of an upsert store, one for each tweet."""
    return _upsert_rows(spark, store).select(*(CURATED_COLUMNS + (PROVENANCE_COLUMNS if with_provenance else [])))


def _replace_partitions(rows: DataFrame, store: str) -> None:
    """Put ``rows`` in place of all partitions of the store that they fall in.

    They are rebalanced on the partition: adaptive execution gives each a few well-sized writer
    tasks (splitting a busy day) instead of a file per task.
    """
    rows.hint("rebalance", "part_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "part_key"
    ).parquet(store)


def upsert_tweets(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge the curated tweets of ``lines`` into a store keyed by tweet_id.

    The store is a Parquet table partitioned by ``upsert_partition(tweet_id)``. A merge reads and
    overwrites only the partitions its incoming tweets fall in. Their new rows are first written in
    full beside the partitions (readers skip names that start with '_'). If the job ends while
    partitions are being replaced, the next merge replaces them again from there, so no tweet is
    lost. Merging the same files again, or files one at a time in arrival order, gives the same
    rows. One merge may run at a time. Returns the store read back.
    """
    prepared = f"{store}/_merge/rows"
    if store_exists(spark, f"{prepared}/_SUCCESS"):
        unfinished = _upsert_rows(spark, prepared)
        if not unfinished.isEmpty():
            _replace_partitions(unfinished, store)
    incoming = curate_tweets(lines, with_provenance=True).where(F.col("tweet_id").isNotNull())
    incoming = stage(incoming.withColumn("part_key", upsert_partition(F.col("tweet_id"))))
    # One value per day of tweets or hash bucket: bounded, and small enough to list.
    touched = [r.part_key for r in incoming.select("part_key").distinct().collect()]
    existing = _upsert_rows(spark, store).where(F.col("part_key").isin(touched))
    merged = merge_latest(existing.drop("part_key"), incoming.drop("part_key"))
    merged.withColumn("part_key", upsert_partition(F.col("tweet_id"))).write.mode("overwrite").parquet(prepared)
    _replace_partitions(_upsert_rows(spark, prepared), store)
    spark.createDataFrame([], UPSERT_TWEET).write.mode("overwrite").parquet(prepared)
    return read_upsert_store(spark, store)


# --- quarantine -------------------------------------------------------------------


def quarantine_rejected_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write every eligible line that gives no curated tweet, with its reason; read back."""
    reject_lines(lines).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
