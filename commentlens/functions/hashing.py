"""Hash-bucket term counts.

Buckets are those of MLlib's ``HashingTF``: MurmurHash3 x86-32 with seed 42 of
the term's UTF-8 bytes, taken non-negative modulo the number of features.  Note
that SQL's ``hash()`` is a different MurmurHash3 variant and gives other buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 2048


def hashed_tf(df: DataFrame, input_col: str, output_col: str = "tf",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a sparse vector of term counts per bucket (colliding terms add)."""
    return HashingTF(inputCol=input_col, outputCol=output_col,
                     numFeatures=num_features).transform(df)


def sparse_parts(vector: Column | str) -> Column:
    """The (indices, values) struct behind a vector column, without densifying."""
    return F.unwrap_udt(F.col(vector) if isinstance(vector, str) else vector)


def explode_sparse(vector: str, index_name: str = "bucket",
                   value_name: str = "tf") -> Column:
    """Generator of one (index, value) row per stored entry of a sparse vector."""
    parts = sparse_parts(vector)
    return F.inline(F.arrays_zip(parts["indices"].alias(index_name),
                                 parts["values"].alias(value_name)))


def term_buckets(df: DataFrame, term_col: str, out_col: str = "bucket",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """Add the bucket of a single term column."""
    tmp = "_term_vec"
    hashed = hashed_tf(df.withColumn("_term_arr", F.array(F.col(term_col))),
                       "_term_arr", tmp, num_features)
    return (hashed.withColumn(out_col, F.element_at(sparse_parts(tmp)["indices"], 1))
            .drop("_term_arr", tmp))


# The bucket of a term in SQL (DuckDB), for reference queries: MurmurHash3
# x86-32 with seed 42 over the term's UTF-8 bytes, taken modulo the number of
# features (2**32 is a multiple of it, so the unsigned hash gives the same
# non-negative residue as the signed one).  ``$TERMS`` names a relation with a
# ``term`` column; the result relation has ``term`` and ``bucket``.
TERM_BUCKETS_SQL = """
hx AS (SELECT term, hex(encode(term)) AS h FROM (SELECT DISTINCT term FROM $TERMS)),
blocks AS (
  SELECT term, len(h) // 2 AS n,
         list_transform(range(len(h) // 8), lambda i:
           CAST(('0x' || substr(h, 8 * i + 7, 2) || substr(h, 8 * i + 5, 2)
                 || substr(h, 8 * i + 3, 2) || substr(h, 8 * i + 1, 2)) AS UBIGINT)) AS words,
         CASE WHEN len(h) % 8 = 0 THEN NULL ELSE CAST(('0x'
           || CASE WHEN len(h) % 8 >= 6 THEN substr(h, len(h) // 8 * 8 + 5, 2) ELSE '' END
           || CASE WHEN len(h) % 8 >= 4 THEN substr(h, len(h) // 8 * 8 + 3, 2) ELSE '' END
           || substr(h, len(h) // 8 * 8 + 1, 2)) AS UBIGINT) END AS tail
  FROM hx),
mixed AS (
  SELECT term, n, tail,
         list_transform(words, lambda k:
           (((((k * 3432918353) & 4294967295) << 15) | (((k * 3432918353) & 4294967295) >> 17))
             & 4294967295) * 461845907 & 4294967295) AS ks
  FROM blocks),
body AS (
  SELECT term, n, tail,
         list_reduce(list_prepend(CAST(42 AS UBIGINT), ks), lambda h, k:
           ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295) * 5 + 3864292196)
             & 4294967295) AS h
  FROM mixed),
tailed AS (
  SELECT term, xor(CASE WHEN tail IS NULL THEN h ELSE xor(h,
           (((((tail * 3432918353) & 4294967295) << 15)
             | (((tail * 3432918353) & 4294967295) >> 17)) & 4294967295)
           * 461845907 & 4294967295) END, CAST(n AS UBIGINT)) AS h
  FROM body),
f1 AS (SELECT term, (xor(h, h >> 16) * 2246822507) & 4294967295 AS h FROM tailed),
f2 AS (SELECT term, (xor(h, h >> 13) * 3266489909) & 4294967295 AS h FROM f1),
term_buckets AS (SELECT term, CAST(xor(h, h >> 16) % $FEATURES AS INTEGER) AS bucket FROM f2)
"""


def term_buckets_sql(terms: str, num_features: int = NUM_FEATURES) -> str:
    """The CTE list of ``TERM_BUCKETS_SQL`` over the relation ``terms``."""
    return TERM_BUCKETS_SQL.replace("$TERMS", terms).replace("$FEATURES", str(num_features))
