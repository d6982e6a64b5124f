"""Capture lines: the raw JSON Lines files a tweet collector writes.

Downstream operators take a DataFrame of lines with the columns
``file_name, line_no, line, arrived_at``. It can come from a folder of capture files
or from a table that already holds one row per line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_GLOB = "*.json"


def eligible_file(file_name: Column) -> Column:
    """True for a capture file the ETL reads: its name ends with '.json' and is not hidden."""
    return file_name.endswith(".json") & ~file_name.startswith(".")


def read_capture_table(spark: SparkSession, path: str) -> DataFrame:
    """Capture lines stored as a table with one row per line (Parquet)."""
    return spark.read.parquet(path).select("file_name", "line_no", "line", "arrived_at")


def read_capture_folder(
    spark: SparkSession, folder: str, with_line_numbers: bool = False
) -> DataFrame:
    """Capture lines read straight from a folder of '*.json' files.

    One scan reads every file, and Spark packs small files into shared tasks.
    ``arrived_at`` is the file's modification time. The line reader splits files
    freely but does not number lines, so ``line_no`` is null unless
    ``with_line_numbers`` is set: then each file is read whole by one task and split
    into numbered lines (capture files are rotated at a bounded size, so a task holds
    one capture file at most).
    """
    reader = spark.read.option("pathGlobFilter", CAPTURE_GLOB).option(
        "recursiveFileLookup", "false"
    )
    if not with_line_numbers:
        return capture_lines_from_text(reader.text(folder))
    files = reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", r"\r?\n\z", "").alias("body"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    lines = files.select(
        "file_name",
        "arrived_at",
        F.posexplode(F.split("body", r"\r?\n")).alias("pos", "line"),
    )
    return lines.select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "arrived_at"
    ).where(eligible_file(F.col("file_name")))


def capture_lines_from_text(raw: DataFrame) -> DataFrame:
    """Lines of a text file scan (batch or stream) in the capture-line layout."""
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ).where(eligible_file(F.col("file_name")))
