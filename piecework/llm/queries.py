"""Queries that run each corpus operator on a directory of tables, given ``(spark, data_dir)``.

Where a result or its fixed columns can be expressed in SQL, ``sql/<function>.sql`` holds the
equivalent DuckDB query.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.llm.decontamination import find_contamination
from piecework.llm.licences import scan_licences
from piecework.llm.page_diff import extract_main_text
from piecework.llm.passages import remove_repeated_passages
from piecework.llm.quality_classifier import fit_quality_model, score_quality
from piecework.llm.quality_rules import apply_quality_rules, fit_quality_rules
from piecework.llm.sharding import write_shards
from piecework.llm.simhash import group_near_duplicates
from piecework.llm.tokenizer import Tokenizer, encode, load_tokenizer
from piecework.llm.url_filter import (
    HostRule,
    filter_urls,
    mine_rules,
    generate_weak_labels,
)
from piecework.sources.files import TempFolder
from piecework.sources.scratch import get_checkpoint_dir

NUM_SHARDS = 16
TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    HostRule("block", "net"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)

_INPUT_SCHEMAS = {
    "documents": {"doc_id": "long", "text": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
    "labels": {"doc_id": "long", "quality": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
}


def result_sql(query_name: str) -> str:
    """Return the SQL statement that computes a query's fixed columns from the input tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, selecting and casting the columns that the operators use."""
    typed_columns = (
        F.col(column).cast(data_type)
        for column, data_type in _INPUT_SCHEMAS[name].items()
    )
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*typed_columns)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set for evaluation. Null ids are not."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and quality ``label`` of the documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return labels.where(~is_held_out(F.col("doc_id")))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return load_tokenizer(spark, f"{model_dir}/{TOKENIZER_FILE}")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps benchmark items, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's text and spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
        "text",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, or rules mined from them and from spam words."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(generate_weak_labels(pages, URL_RULES))
    return filter_urls(pages, URL_RULES, mined_rules).drop("url")


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return their assignments.

    Without ``output_dir``, files are stored under ``spark.checkpoint.dir`` until the application ends.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_path = (
        output_dir
        or f"{TempFolder(spark, f'{get_checkpoint_dir(spark)}/piecework').path}/shards"
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(docs, output_path, shards).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes, and where the names occur."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("licences", lambda match: match["base"])
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by its statistics, using trees fitted to the quality labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = apply_quality_rules(
        docs, fit_quality_rules(docs, read_training_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for comparing runs."""
    docs = read_table(spark, data_dir, "documents")
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode(
        docs, load_default_tokenizer(spark, tokenizer_dir), also_decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")
