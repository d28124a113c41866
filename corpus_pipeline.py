"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py <data_dir> <new output folder>

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output. Null and empty texts are treated as having no words.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.llm.decontamination import drop_contaminated
from piecework.llm.passages import remove_repeated_passages
from piecework.llm.quality_classifier import drop_low_quality, fit_quality_model
from piecework.llm.queries import (
    load_default_tokenizer,
    read_table,
    read_training_labels,
)
from piecework.llm.simhash import drop_near_duplicates
from piecework.llm.tokenizer import encode
from piecework.session import build_session
from piecework.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Keep all if there are no negative labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents emptied by this."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_emptied = (F.col("n_removed_words") > 0) & (F.col("text") == "")
    return (
        deduped_df.where(~is_emptied).select(updated_row.alias("row")).select("row.*")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the encoding round-trips."""
    encoded_df = encode(
        docs.select("doc_id", "text"), load_default_tokenizer(spark), also_decode=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
