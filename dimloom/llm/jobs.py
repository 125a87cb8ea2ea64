"""Runnable jobs over a corpus: one function per query, ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as ``<table>.parquet``. Each job runs its operator over the whole table and derives
plain result columns from what the operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import (boosting, decontamination, language_id, lines, negatives, packing, phrases, quality_rules,
                         repeats, simhash, toxicity, url_rules, warc)
from dimloom.llm.texts import held_out
from dimloom.sources.workspace import new_work_folder


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return repeats.remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def _predicted():
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    docs, fold = _read(spark, source_dir, "documents"), held_out("doc_id", 3, 1)
    model = boosting.train(docs, _read(spark, source_dir, "labels").where(~fold))
    return boosting.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", fold.alias("held_out"), "score", _predicted())


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then look every one up and read it back."""
    pages, folder = _read(spark, source_dir, "pages"), new_work_folder(spark, "warc")
    shards = warc.write_index(warc.write_records(pages, folder), folder)
    found = warc.locate(pages.select("url", F.col("page_id").alias("page")), shards, folder)
    return warc.read_records(found, folder).withColumnRenamed("page", "page_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    docs, fold = _read(spark, source_dir, "documents"), held_out("doc_id", 5, 0)
    model = toxicity.train(docs.where(~fold), _read(spark, source_dir, "labels").where(~fold))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", fold.alias("held_out"), "score", _predicted())


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenized and placed in training sequences of 2048 tokens.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    return pack_documents(_read(spark, source_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packed_sequences`` of the given documents."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, fold = _read(spark, source_dir, "documents"), held_out("doc_id", 3, 1)
    return language_id.identify(docs, ~fold, keep=["doc_id"]).select(
        "doc_id", fold.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return decontamination.find_items(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    return url_rules.judge_urls(_read(spark, source_dir, "pages"), keep=["page_id"])


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, searched for among all. Every seventh
    vector moves to the next label first, so that close neighbours differ in label."""
    vectors, moved = _read(spark, source_dir, "embeddings"), (F.col("label") + 1) % 10
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, moved).otherwise(F.col("label")))
    return negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def common_lines_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of every document stand in ten or more, and a digest of the others."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    return lines.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mined_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(_read(spark, source_dir, "documents"))
