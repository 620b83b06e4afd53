"""From raw documents to shuffled token records, in stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it kept, and returns
a DataFrame with the columns of ``documents``; the last one returns what it wrote. :func:`run` writes
every stage's result as Parquet and reads it back, so that a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm import contamination, mixing, simhash, token_records, toxicity
from sunledger.llm.jobs import tokenizer_path
from sunledger.llm.storage import fresh_files_dir, written_table
from sunledger.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity model lets pass."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_of_group(docs, shingle_words=3, max_distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return contamination.drop_contaminated(
        docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until all sources have equal shares, and shuffle them."""
    return mixing.mix_sources(docs, number=None)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token records in their shuffled order, and describe each."""
    return token_records.encode_documents(
        docs, fresh_files_dir(spark, "corpus"), tokenizer_path(), by_id=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name)
    return docs
