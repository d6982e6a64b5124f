"""The tweet store: a Parquet table that the ETL replaces, appends to or merges into.

The store is partitioned by ``lang``, the dashboards' main filter, so a language
choice prunes whole directories before any file is opened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import CURATED_TWEET

STORE_PARTITION = "lang"


def overwrite_store(df: DataFrame, path: str) -> None:
    """Replace the store with ``df`` in one overwrite.

    Replacing the store's contents is the point of a full refresh, so this is the one
    writer that overwrites a path it is given; the other jobs write to new paths. A
    failed write raises; rerunning it gives the same store. The overwrite is not
    atomic on a plain file system, so a failed refresh must be rerun.
    """
    df.write.mode("overwrite").partitionBy(STORE_PARTITION).parquet(path)


def append_store(df: DataFrame, path: str) -> bool:
    """Append ``df`` to the store, keeping every stored row.

    An empty batch is skipped, so it never creates empty files or an unreadable
    store. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    df.write.mode("append").partitionBy(STORE_PARTITION).parquet(path)
    return True


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read the store, projecting ``columns`` (all curated columns by default).

    No predicate is applied here; callers filter, and filters on ``lang`` prune
    partitions. A store that does not exist yet reads as an empty table.
    """
    columns = list(columns or CURATED_TWEET.fieldNames())
    if store_exists(spark, path):
        df = spark.read.schema(CURATED_TWEET).parquet(path)
    else:
        df = spark.createDataFrame([], CURATED_TWEET)
    return df.select(*[F.col(c) for c in columns])
