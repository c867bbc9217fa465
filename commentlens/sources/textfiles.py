"""CSV readers and writers that keep comment text intact.

Comments hold line breaks, quotes, separators and edge spaces.  Spark's CSV defaults would trim
edge spaces on write and split quoted records that span lines on read.  Here fields are
quoted when needed with quotes doubled inside (RFC 4180), and nothing is trimmed.  An empty
field reads back as null.

One large file is read by many tasks.  A line break ends a record only if the number of quotes
before it, from the start of the file on, is even.  A first pass counts the quotes of each
block of the file; then every task knows whether its block begins within a record.  Only the
pieces of records that reach over a block's end are moved to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_FORMAT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


class BlockStart(NamedTuple):
    """Where the record began that is open at a block's start; ``inside`` is false without one."""

    inside: bool
    began: int


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              mode: str = "overwrite") -> None:
    """Write CSV with (by default) a header row and no index column."""
    (df.write.mode(mode).options(**_FORMAT)
     .option("header", str(header).lower()).option("sep", sep).csv(path))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """((file, block), lines) for each run of lines of one block."""
    for batch in batches:
        files, starts, lines = batch.columns
        new = np.flatnonzero(np.diff(starts.to_numpy(), prepend=-1) | np.append(
            1, pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)))
        for a, b in zip(new.tolist(), [*new[1:].tolist(), batch.num_rows]):
            yield (files[a].as_py(), starts[a].as_py()), lines.slice(a, b - a)


def _quotes_so_far(lines: pa.Array) -> np.ndarray:
    return np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))


def _block_starts(lines: DataFrame) -> dict[tuple[str, int], BlockStart]:
    """How each block of the files begins.  A few numbers for each block reach the driver."""
    def count(batches):
        for (file, block), part in _blocks(batches):
            odd = _quotes_so_far(part) % 2 == 1
            yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "odd": bool(odd[-1]), "some_odd": bool(odd.any())}])

    parts = lines.mapInArrow(count, "file string, block long, odd boolean, some_odd boolean")
    parts = parts.withColumn("part", F.monotonically_increasing_id())
    starts, file, inside, began = {}, None, False, 0
    for row in sorted(parts.collect(), key=lambda r: (r.file, r.block, r.part)):
        if row.file != file:
            file, inside, began = row.file, False, 0
        starts.setdefault((file, row.block), BlockStart(inside, began))
        if not inside or row.some_odd:  # a record that is open after this part began in it
            began = row.block
        inside ^= row.odd
    return starts


def csv_records(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """The records of CSV files as text (``record``), line breaks in quoted fields included.

    Blank lines are no records.  With ``header``, the first record of each file is left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", "_metadata.file_block_start", "value")
    starts = _block_starts(lines)

    def whole_and_split(batches):
        """Whole records, and pieces (file, began, place) of those that reach over the end of a block."""
        at, held = None, []

        def rows(records, began=None, place=None):
            n = len(records)
            return pa.RecordBatch.from_arrays([
                pa.array([at[0]] * n, pa.string()), pa.array([began] * n, pa.int64()), pa.array([place] * n, pa.int64()),
                pa.array(records, pa.string())], ["file", "began", "place", "record"])

        def open_piece():
            if held:
                # A first record that is left out is marked by its place.
                yield rows(["\n".join(held)], start.began if continued else at[1], -1 if skip else at[1])

        for now, part in _blocks(batches):
            if now != at:
                yield from open_piece()
                if now not in starts:
                    raise RuntimeError("the file's blocks have changed since it was opened: read it again")
                at, held, start = now, [], starts[now]
                inside = continued = start.inside
                skip = header and now[1] == 0
            odd = (_quotes_so_far(part) + inside) % 2 == 1
            texts, whole, first = part.to_pylist(), [], 0
            for end in np.flatnonzero(~odd).tolist():
                record = "\n".join([*held, *texts[first:end + 1]]) if held or first < end else texts[end]
                held, first = [], end + 1
                if continued:
                    yield rows([record], start.began, at[1])
                    continued = False
                elif skip:
                    skip = False
                elif record:
                    whole.append(record)
            held.extend(texts[first:])
            inside = bool(odd[-1])
            yield rows(whole)
        yield from open_piece()

    found = lines.mapInArrow(whole_and_split, "file string, began long, place long, record string")
    split = found.filter("began is not null").groupBy("file", "began").agg(
        F.array_sort(F.collect_list(F.struct("place", "record"))).alias("parts")).filter("parts[0].place >= 0")
    return found.filter("began is null").select("record").union(split.select(F.array_join("parts.record", "\n")))


def _parse(records: DataFrame, schema: StructType, sep: str) -> DataFrame:
    parsed = F.from_csv("record", schema.toDDL(), {**_FORMAT, "sep": sep})
    return records.select(parsed.alias("fields")).select("fields.*")


def _first_columns(spark: SparkSession, path: str, header: bool, sep: str) -> list[str]:
    reader = spark.read.options(**_FORMAT).option("multiLine", "true")
    return reader.option("header", str(header).lower()).option("sep", sep).csv(path).columns


def read_csv_header(spark: SparkSession, path: str, schema: str | None = None,
                    sep: str = ",") -> DataFrame:
    """Read CSV with a header; quoted records may span lines.  Fields are taken by position."""
    kinds = StructType.fromDDL(schema) if schema else StructType(
        [StructField(c, StringType()) for c in _first_columns(spark, path, True, sep)])
    return _parse(csv_records(spark, path, header=True), kinds, sep)


def read_csv_positional(spark: SparkSession, path: str, columns: dict[str, str],
                        sep: str = ",") -> DataFrame:
    """Read headerless CSV and keep columns by position (``_c0``, ``_c1``, ...),
    renamed as given; all fields are strings."""
    kinds = StructType([StructField(c, StringType()) for c in _first_columns(spark, path, False, sep)])
    df = _parse(csv_records(spark, path, header=False), kinds, sep)
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
