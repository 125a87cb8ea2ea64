"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written before the next one reads it. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import decontamination, jobs, language_id, repeats, simhash
from dimloom.sources.workspace import scratch_table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without a letter or unlike any known language."""
    columns = docs.columns
    return language_id.identify(docs, F.col("lang").isNotNull()).where("not rejected").select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages that stand in an earlier document; drops documents of which nothing is left."""
    columns = docs.columns
    cut = repeats.remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return (cut.where((F.octet_length("kept") > 0) | F.col("n_spans").isNull() | (F.col("n_spans") == 0))
            .withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("n_spans") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
            .select(*columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenizes the documents and places them in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = scratch_table(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
