"""Reading the stored tables and the small reference lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, fmt: str = "parquet", path: str | None = None,
               **options: str) -> DataFrame:
    """Read a whole stored table through any connector.

    Parquet, ORC and the like take a path; connectors addressed by options (for
    example a Cassandra table by ``keyspace`` and ``table``) take none.
    """
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def append_table(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                 table: str | None = None, **options: str) -> None:
    """Append rows to a stored table, creating it on first use.

    The table is found by its ``path``, by the name ``table`` in the session's catalog, or by
    the connector's ``options`` alone.
    """
    writer = df.write.format(fmt).options(**options).mode("append")
    if table is not None:
        writer.saveAsTable(table)
    else:
        writer.save(path)


def load_stopwords(spark: SparkSession, tables_dir: str, lang: str = "ru") -> list[str]:
    """Words of the stop list for one language, exactly as stored.

    The list is a text setting: it is saved with a model and becomes a hash set in the plan.
    """
    words = (read_table(spark, tables_dir, "stop_words")
             .filter(F.col("lang") == lang).select("word").distinct())
    return sorted(r.word for r in words.filter("word is not null").collect())
