"""Incremental ingest and running counts as capture files land in a folder.

The file source records every file it has read in the checkpoint, so a restarted
query never reads a file twice and resumes where it stopped. Files are taken in
modification-time order, which is their arrival order. No watermark is set: a late
tweet updates its own day like any other, and nothing is dropped for lateness.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.curate import curate_tweets
from touchline.operators.tweet_metrics import hashtag_occurrences
from touchline.sources.capture import CAPTURE_GLOB, capture_lines_from_text
from touchline.sources.store import STORE_PARTITION


# The file source skips files older than this, relative to the newest one it has seen.
KEEP_FILES = "36500d"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def capture_stream(
    spark: SparkSession,
    landing: str,
    files_per_trigger: int | None = None,
    max_file_age: str = KEEP_FILES,
) -> DataFrame:
    """Capture lines of the '*.json' files landing in a folder, as a stream.

    Files are taken oldest first, however late they arrive. The source remembers every
    file it has seen (about 200 bytes each on the driver); a landing folder that is
    cleared after a known time can give that time as ``max_file_age`` to bound this, and
    files that are older than that when they land are then skipped.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", CAPTURE_GLOB)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    reader = reader.option("maxFileAge", max_file_age)
    return capture_lines_from_text(reader.load(landing))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Hold ``settings`` in the session. A stream that starts meanwhile keeps them."""
    usual = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in usual.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """How a stream should write its files in ``checkpoint``, unless the session already says how.

    On a local or mounted file system, Spark's usual way starts operating system processes for every
    file, which can take a quarter of a small batch's time. Plain renames are as safe there. The file
    source takes this from the session when it first looks for files, which is after the stream's start.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen = spark.conf.get(CHECKPOINT_FILES, None) is not None
    return {} if chosen or system.getUri().getScheme() != "file" else {CHECKPOINT_FILES: PLAIN_FILES}


def run_stream(spark: SparkSession, writer, checkpoint: str, settings: dict[str, str] | None = None) -> None:
    """Run a stream over what has landed, then stop. ``settings`` are its own, not the session's."""
    with session_settings(spark, checkpoint_settings(spark, checkpoint)):
        with session_settings(spark, settings or {}):
            query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Start the ingest stream and return its query handle.

    With ``every`` (for example ``"1 minute"``) it keeps running and picks up new
    files at that interval until stopped; without it, it processes the files present
    at start and stops. The Parquet sink commits each micro-batch in its log, so
    readers of the store never see a partial batch and a replayed batch is not
    written twice.
    """
    curated = curate_tweets(capture_stream(spark, landing, files_per_trigger))
    writer = (
        curated.writeStream.format("parquet")
        .option("path", store)
        .partitionBy(STORE_PARTITION)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    with session_settings(spark, checkpoint_settings(spark, checkpoint)):
        return writer.option("checkpointLocation", checkpoint).start()


def ingest_to_store(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Curate every file not yet ingested, append its tweets to the store, then stop."""
    with session_settings(spark, checkpoint_settings(spark, checkpoint)):
        start_ingest(spark, landing, store, checkpoint, files_per_trigger).awaitTermination()


def _publish_updates(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return publish


def _run_counts(counts: DataFrame, output: str, checkpoint: str) -> None:
    """Run a stream of counts over what has landed, its state in at most one partition per core.

    Every batch loads and commits every partition of the state, however few keys it changes, so
    more partitions than cores only add to the time of a batch. Spark fixes their number in the
    checkpoint at a stream's first start.
    """
    spark = counts.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    writer = counts.writeStream.outputMode("update").foreachBatch(_publish_updates(output))
    run_stream(spark, writer, checkpoint, {"spark.sql.shuffle.partitions": str(partitions)})


def running_daily_volume(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Keep tweets per UTC day in durable state, publishing the changed days per batch."""
    tweets = curate_tweets(capture_stream(spark, landing, files_per_trigger))
    counts = (
        tweets.where(F.col("date_only").isNotNull())
        .groupBy("date_only")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    _run_counts(counts, output, checkpoint)


def running_hashtag_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Keep occurrences per hashtag in durable state, publishing changed tags per batch."""
    tweets = curate_tweets(capture_stream(spark, landing, files_per_trigger))
    counts = hashtag_occurrences(tweets).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    _run_counts(counts, output, checkpoint)


def read_published_counts(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The current counts: for each key, the row of its latest published batch.

    Publishing appends the changed rows of every batch. A batch replayed after a
    failure appends the same values again under the same batch id, so taking the
    latest batch per key gives the exact running count.
    """
    updates = spark.read.parquet(output)
    value_cols = [c for c in updates.columns if c not in (key, "batch_id")]
    latest = updates.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    )
    return latest.select(key, *[F.col("_v." + c).alias(c) for c in value_cols])
