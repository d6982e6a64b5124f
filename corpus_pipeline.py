"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the tables; its result is written and read again before the next one starts, so a failed run
can go on from the last finished stage. All stages but the last return documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.exact_copies import drop_exact_copies
from touchline.llm.near_copies import drop_near_copies
from touchline.llm.packing import pack_documents
from touchline.llm.quality import drop_poor_documents
from touchline.llm.repeats import cut_repeats
from touchline.llm.shared import documents_table, staged


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once from the texts."""
    return cut_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder."""
    docs = documents_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
