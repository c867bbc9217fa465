"""Text dumps of earlier scoring runs.

Each dump line looks like ``Row(toxicity=DenseVector([p0, p1]))``; the second
number is the negative probability.  Parsing is a regular expression and a
checked cast, so it runs as plain Spark SQL on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; or not-a-number spelled 'nan' in any case.
NUMBER = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|(?i:nan)"
# The inside of the first complete DenseVector([...]) of a line.
VECTOR_BODY = r"DenseVector\(\[([^\]]*)\]\)"


def parse_number(text: Column) -> Column:
    """Text to double when the whole (trimmed) text is a number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(f"^(?:{NUMBER})$"), t.try_cast("double"))


def dumped_probability(line: Column | str, index: int = 1) -> Column:
    """The ``index``-th number of the first DenseVector in the line, or null."""
    line = F.col(line) if isinstance(line, str) else line
    body = F.regexp_extract(line, VECTOR_BODY, 1)
    has_vector = line.rlike(VECTOR_BODY)
    parts = F.split(body, ",")
    return F.when(has_vector & (F.size(parts) > index),
                  parse_number(F.element_at(parts, index + 1)))


def parse_score_lines(dumps: DataFrame) -> DataFrame:
    """One row per (run_id, line_no) with its negative probability (null if unparsed)."""
    distinct = dumps.dropDuplicates(["run_id", "line_no"])
    return distinct.select("run_id", "video_id", "line_no", "line",
                           dumped_probability("line").alias("negative_proba"))


def read_score_list(spark, path: str) -> DataFrame:
    """Read a plain score list, one probability per line, as ``negative_proba``."""
    lines = spark.read.text(path)
    return lines.select(parse_number(F.col("value")).alias("negative_proba"))


def write_score_list(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one probability per line in a decimal form that reads back exactly
    ('NaN' for not-a-number); with ``partition_by``, one folder per value."""
    text = F.col("negative_proba").cast("string").alias("value")
    writer_df = df.select(text, partition_by) if partition_by else df.select(text)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
