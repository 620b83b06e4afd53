"""The operators of this package, applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads ``documents``, ``labels``, ``benchmark`` or ``pages``
from ``data_dir``, whole. Long results such as spans are also given as counts and checksums, so that
two runs can be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    ball_tree,
    collocations,
    contamination,
    license_scan,
    main_text,
    mixing,
    multiset_hash,
    secret_scan,
    sharding,
    shingle_join,
    simhash,
    token_records,
    toxicity,
)
from sunledger.llm.storage import fresh_files_dir
from sunledger.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``held_out`` tells whose labels the model never saw.

    ``learned`` is false for all where there were too few labels to learn from.
    """
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.lit(model.learned).alias("learned"))


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records and describe them as read back."""
    return token_records.encode_documents(
        _table(spark, data_dir, "documents"), fresh_files_dir(spark, "token_records"),
        tokenizer_path())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in every document."""
    found = contamination.contaminated_documents(_table(spark, data_dir, "documents"),
                                                 _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document."""
    base = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))


def license_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license names in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents")).withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that every source has an equal share of the text."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy."""
    return multiset_hash.fingerprint_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.main_texts(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by close fingerprints of three-word shingles."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into sixteen shards, equal in rows."""
    return sharding.shard(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ball_tree.search(_table(spark, data_dir, "documents"),
                            _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by the share of five-word shingles that they have in common."""
    return shingle_join.near_copies(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, over all documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
