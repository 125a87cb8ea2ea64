"""Every corpus job over odd, empty and clashing tables, and accuracy on held-out rows."""

import os

import pytest
from pyspark.sql import functions as F

from dimloom.llm import jobs
from dimloom.sources.workspace import new_work_folder

JOBS = {
    "near_duplicate_groups": "documents", "repeated_passages": "documents", "quality_scores": "documents",
    "toxicity_scores": "documents", "packed_sequences": "documents", "document_languages": "documents",
    "quality_verdicts": "documents", "benchmark_leaks": None, "archived_pages": "pages", "url_verdicts": "pages",
    "mined_negatives": None, "common_lines_dropped": "documents", "mined_phrases": None,
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows(spark, odd, name):
    """Missing values, repeated rows: every row is answered."""
    found = getattr(jobs, name)(spark, odd)
    if name == "packed_sequences":
        found = found.where("piece = 0")
    rows = found.count()
    if name == "archived_pages":  # a page listed twice is read back as often
        assert found.select("page_id").distinct().count() == spark.read.parquet(f"{odd}/pages.parquet").select("page_id").distinct().count()
    elif JOBS[name]:
        assert rows == spark.read.parquet(f"{odd}/{JOBS[name]}.parquet").count()


@pytest.fixture(scope="module")
def empty_dir(spark, sf_small):
    """Tables without rows, with columns named like results and internal ones."""
    folder = new_work_folder(spark, "empty")
    for table in ("documents", "pages", "benchmark", "labels", "embeddings"):
        (spark.read.parquet(f"{sf_small}/{table}.parquet").limit(0).withColumns({
            c: F.lit("x") for c in ("score", "fingerprint", "kept", "n_words", "verdict", "key", "piece", "t")})
         .write.parquet(f"{folder}/{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_with_clashing_columns(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0


@pytest.fixture(scope="module")
def sample(odd):
    return os.path.join(os.path.dirname(odd), "sf0.01")


@pytest.mark.parametrize("name, label, least", [("quality_scores", "quality", 0.97), ("toxicity_scores", "toxic", 0.94)])
def test_held_out_accuracy(spark, sample, name, label, least):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    right = getattr(jobs, name)(spark, sample).where("held_out").join(labels, "doc_id").select(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least


def test_held_out_languages(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").where("lang is not null")
    found = jobs.document_languages(spark, sample).join(docs, "doc_id").where("held_out")
    right, rejected = found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")),
                                   F.avg(F.col("rejected").cast("int"))).first()
    assert right >= 0.97 and rejected <= 0.01
