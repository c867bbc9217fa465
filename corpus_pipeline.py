"""Preparation of a document collection for training, stage by stage.

Each stage is a function of (spark, docs, tables_dir): it takes the documents that the
stage before it kept and returns those that it keeps.  ``run`` writes every stage's result
as a Parquet table in the shared folder and reads it for the next one, so a lost executor
costs at most one stage.

Every stage takes null and empty texts, repeated rows, an empty table and further columns,
which it hands on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.llm import decontamination, mixing, near_duplicates, secret_scan, toxicity
from commentlens.session import materialize
from commentlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Texts without a known word, null ones included, stay; so do all where ``labels`` has not both kinds.
    """
    return toxicity.drop_toxic(docs, toxicity.toxicity_model(spark, docs, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id.

    Of repeated rows one stays; documents without words all do.
    """
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.  Null texts hold none; an empty benchmark drops nothing."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts.  Null texts stay null."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with the words taken of each.

    Documents without words are never taken; those of a null source are a source of their own.
    """
    sized = docs.withColumns({"size": mixing.word_count("text"), "_quality": mixing.quality_weight("text")})
    return mixing.mix_sources(sized, quality="_quality").filter("taken > 0").drop("_quality")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
