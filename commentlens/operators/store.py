"""The comment store: one row per distinct comment text, appended idempotently.

Texts are compared exactly (case, white space and Unicode as stored).  A load
appends only texts the store does not hold yet, so loading the same rows again,
loading them in pieces or re-running a load after a stop adds nothing.  Null and
empty texts are never stored; blank ones are.  One writer at a time is assumed.

A store that gets many loads is kept as a catalog table, bucketed and sorted by text.  A load is
then dealt out to the same buckets, and the texts already stored stay where they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_store(spark: SparkSession, path: str, schema: str = "comment string") -> DataFrame | None:
    """The stored table at ``path``, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_texts(texts: DataFrame, existing: DataFrame | None, col: str = "comment") -> DataFrame:
    """Distinct non-empty texts of ``texts`` that ``existing`` does not hold."""
    c = F.col(col)
    fresh = texts.select(c).filter(c.isNotNull() & (c != "")).distinct()
    return fresh if existing is None else fresh.join(existing.select(c), col, "left_anti")


def store_unique(texts: DataFrame, path: str, col: str = "comment") -> None:
    """Append to the store at ``path`` (creating it) the texts it lacks."""
    spark = texts.sparkSession
    existing = read_store(spark, path, f"{col} string")
    new_texts(texts, existing, col).write.mode("append").parquet(path)


def table_buckets(spark: SparkSession, table: str) -> int:
    """Number of buckets of a stored catalog table."""
    described = spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()
    if described is None:
        raise ValueError(f"{table} is not bucketed")
    return int(described.data_type)


def missing_texts(texts: DataFrame, table: str, buckets: int, col: str = "comment") -> DataFrame:
    """Distinct non-empty texts that the bucketed ``table`` lacks.  Only ``texts`` are shuffled."""
    spark, c = texts.sparkSession, F.col(col)
    fresh = texts.select(c).filter(c.isNotNull() & (c != "")).repartition(buckets, col).distinct()
    if not spark.catalog.tableExists(table):
        return fresh
    return fresh.join(spark.table(table).select(col).hint("merge"), col, "left_anti")


def store_unique_in_table(texts: DataFrame, table: str, path: str | None = None, col: str = "comment",
                          buckets: int | None = None) -> None:
    """Append to the catalog table ``table`` the texts it lacks.

    The first load creates it at ``path`` (in the warehouse by default) with ``buckets``
    buckets, as many as the session's shuffle partitions unless given.
    """
    spark = texts.sparkSession
    if spark.catalog.tableExists(table):
        buckets = table_buckets(spark, table)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = missing_texts(texts, table, buckets, col).write.mode("append").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.bucketBy(buckets, col).sortBy(col).saveAsTable(table)


def load_with_ids(rows: DataFrame, path: str, id_col: str = "id") -> None:
    """Append every row with a fresh random UUID; repeated rows stay repeated.

    ``uuid()`` is evaluated once, when the rows are written; readers see the
    stored ids.
    """
    (rows.select(F.expr("uuid()").alias(id_col), *rows.columns)
     .write.mode("append").parquet(path))
