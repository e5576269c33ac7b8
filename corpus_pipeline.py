"""Preparing a training corpus: five stages over the documents table.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stages before it kept, and returns a DataFrame. Between stages the documents
are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm import benchmark_leaks, lines, mixing, near_duplicates, quality
from edustats.llm.tables import read_table, store


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    # Whole rows are set aside, so that no column of theirs is taken for a score.
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return quality.scored(rows, read_table(spark, folder, "labels")).where("predicted = 1").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand in an earlier document; drop documents left empty."""
    cut = lines.without_repeated_lines(docs)
    return cut.where("lines_removed = 0 or trim(text) <> ''").withColumn("n_chars", F.when(
        F.col("lines_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))) \
        .select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return benchmark_leaks.decontaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight calls for, repeating documents of
    sources that are too small; a text cut at the end of the mix is shorter."""
    length = F.least("n_chars", F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return mixing.mixed_documents(docs).withColumn("n_chars", length)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
