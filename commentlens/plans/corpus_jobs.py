"""Jobs that assemble the labelled corpora and the prepared training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.operators import corpus as C
from commentlens.functions.text import strip_ws, with_sql_classes
from commentlens.operators.comments import distinct_scrapes, repeat_per_row
from commentlens.operators.near_copies import near_copy_groups
from commentlens.plans.inputs import Inputs
from commentlens.session import shared_dir
from commentlens.sources.tables import append_table, table_path
from commentlens.sources.textfiles import read_csv_header, read_csv_positional, write_csv


def _polar_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Read with a declared schema: a class file's columns are known, not inferred.
    return spark.read.schema(C.POLAR_SCHEMA).parquet(table_path(tables_dir, "polar_posts"))


def _rated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(C.RATED_SCHEMA).parquet(table_path(tables_dir, "rated_texts"))


def build_polar_corpus(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Load both class files into the corpus table, labelled by file; returns the
    rows appended (the table is created on first use)."""
    table = os.path.join(out_dir or shared_dir(spark, "corpus"), "labeled_posts")
    append_table(C.polar_corpus(_polar_posts(spark, tables_dir)), table)
    return spark.read.parquet(table)


def build_rated_corpus(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Label reviews by the sign of their rating and append them to the corpus table."""
    table = os.path.join(out_dir or shared_dir(spark, "corpus"), "labeled_reviews")
    append_table(C.rated_corpus(_rated_texts(spark, tables_dir)), table)
    return spark.read.parquet(table)


def load_corpus_files(spark: SparkSession, positive: str, negative: str, ratings: str,
                      polar_table: str, rated_table: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Load headerless class files and a rating file, and append each corpus to its named table.

    The class files hold id, time, user and text, separated by commas (``positive``) and
    semicolons (``negative``); the rating file holds text and rating.  An empty text is a
    missing one: it stays as '' in the class files' corpus, and its review is dropped.
    Returns (corpus, text, label) of all rows that both tables then hold.
    """
    polar = [C.label_constant(read_csv_positional(spark, path, {"_c3": "text"}, sep).fillna(""), label)
             for path, sep, label in ((positive, ",", 1), (negative, ";", 0))]
    reviews = read_csv_positional(spark, ratings, {"_c0": "text", "_c1": "rating"}).filter("text != ''")
    label = C.binarize_rating(C.cast_rating("rating"))
    append_table(polar[0].union(polar[1]), fmt=fmt, table=polar_table, **options)
    append_table(reviews.select("text", label.alias("label")).filter("label is not null"),
                 fmt=fmt, table=rated_table, **options)
    stored = [spark.table(table).select(F.lit(corpus).alias("corpus"), "text", "label")
              for corpus, table in (("polar", polar_table), ("rated", rated_table))]
    return stored[0].union(stored[1])


def append_corpus_table(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Append the class-file corpus twice to a new table; every row ends up twice."""
    table = os.path.join(out_dir or shared_dir(spark, "corpus"), "appended")
    rows = C.polar_corpus(_polar_posts(spark, tables_dir)).select("doc_id", "text", "label")
    append_table(rows, table)
    append_table(rows, table)
    return spark.read.parquet(table)


def rating_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each review's raw rating is read and which label it gets."""
    return C.rating_labels(_rated_texts(spark, tables_dir)).select(
        "text_id", "rating_raw", "rating_value", "label")


def rating_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of reviews labelled 0 or 1, neutral, unreadable or without text."""
    labels = C.rating_labels(_rated_texts(spark, tables_dir))
    v = F.col("rating_value")
    outcome = (F.when(v.isNull(), "unreadable").when(v == 0, "neutral")
               .when(F.col("text").isNull(), "null_text")
               .otherwise(F.concat(F.lit("label_"), F.col("label").cast("string"))))
    return (labels.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def parse_post_times(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Epoch-seconds text of the class files to timestamps, with a status; rows
    with an invalid value are written to a quarantine table."""
    posts = distinct_scrapes(_polar_posts(spark, tables_dir), "post_id")
    raw = strip_ws("posted_raw")
    valid = raw.rlike(r"^[0-9]{1,12}$")
    status = (F.when(raw.isNull() | (raw == ""), "missing")
              .when(valid, "ok").otherwise("invalid"))
    out = posts.select("post_id", "posted_raw",
                       F.when(valid, F.timestamp_seconds(raw.cast("long"))).alias("posted_at"),
                       status.alias("status"))
    quarantine = os.path.join(out_dir or shared_dir(spark, "post-times"), "invalid")
    out.filter(F.col("status") == "invalid").write.mode("overwrite").parquet(quarantine)
    return out.select("post_id", "posted_at", "status")


def read_class_file_positional(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write each class as a headerless CSV (';' for negative, ',' for positive),
    then read both back by position: the fourth field is the text."""
    base = out_dir or shared_dir(spark, "class-files")
    posts = _polar_posts(spark, tables_dir)
    fields = ["post_id", "posted_raw", "user_name", "text", "source_file"]
    parts = []
    for source, sep in (("negative.csv", ";"), ("positive.csv", ",")):
        path = os.path.join(base, source)
        write_csv(posts.filter(F.col("source_file") == source).select(*fields), path,
                  header=False, sep=sep)
        parts.append(C.label_constant(read_csv_positional(spark, path, {"_c3": "text"}, sep=sep),
                                      C.CLASS_FILES[source]))
    return parts[0].unionByName(parts[1])


def comment_csv_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write scrape ids and comments as CSV with a header and read them back."""
    path = os.path.join(out_dir or shared_dir(spark, "csv"), "comments")
    write_csv(Inputs(spark, tables_dir).comments.select("scrape_id", "comment"), path)
    return read_csv_header(spark, path, schema="scrape_id bigint, comment string")


def labelled_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both labelled corpora by column name: doc_id, corpus, label, text."""
    polar = C.polar_corpus(_polar_posts(spark, tables_dir))
    rated = C.rated_corpus(_rated_texts(spark, tables_dir))
    return (C.union_corpora(("polar", polar), ("rated", rated))
            .filter(F.col("text").isNotNull() & F.col("label").isNotNull()))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or held-out part of every corpus id, by a fixed hash of the id."""
    ids = labelled_corpora(spark, tables_dir).select("doc_id").distinct()
    return ids.select("doc_id", C.holdout_split("doc_id").alias("split"))


def prepare_training_corpus(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Run the lemma chain over both corpora, assign the split and store the
    result at ``path`` so later fits read lemmas instead of redoing text work.

    Rows sharing (corpus, doc_id) are copies, so the chain runs once per id and
    the rows are repeated back as often as they occur.
    """
    inp = Inputs(spark, tables_dir)
    rows = labelled_corpora(spark, tables_dir)
    distinct = rows.groupBy("corpus", "doc_id").agg(
        F.first("label").alias("label"), F.first("text").alias("text"))
    lem = inp.lemmas_of(distinct, "text", ["corpus", "doc_id"])
    prepared = (repeat_per_row(lem, rows, ["corpus", "doc_id"])
                .select("doc_id", "corpus", "label", "text", "lemmas",
                        C.holdout_split("doc_id").alias("split")))
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_training_corpus(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Union both corpora, lemmatise, split 70/30 and persist the prepared corpus."""
    path = os.path.join(out_dir or shared_dir(spark, "training"), "prepared")
    return prepare_training_corpus(spark, tables_dir, path)


def near_copy_free_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or held-out part of every labelled text, with all near-copies on the same side.

    Texts whose sets of lemmas overlap by four fifths are near-copies, and so are texts without
    lemmas.  A whole group of them goes where its smallest id belongs.
    """
    path = os.path.join(shared_dir(spark, "training"), "prepared")
    prepared = prepare_training_corpus(spark, tables_dir, path).select("corpus", "doc_id", "lemmas")
    # Rows of one id have the same lemmas, and so the same group.
    groups = near_copy_groups(prepared, "lemmas", "doc_id").select("corpus", "doc_id", "group_id").distinct()
    return groups.select("corpus", "doc_id", "group_id", C.holdout_split("group_id").alias("split"))


def corpus_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance per corpus and split, with 'all' totals (nine rows)."""
    rows = labelled_corpora(spark, tables_dir).withColumn("split", C.holdout_split("doc_id"))
    counts = rows.groupBy("corpus", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") == 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"))
    # Totals over the handful of (corpus, split) cells: a cube with 'all' for the rolled-up levels.
    grid = (counts.cube("corpus", "split")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_negative").alias("n_negative"),
                 F.sum("n_positive").alias("n_positive"))
            .select(F.coalesce("corpus", F.lit("all")).alias("corpus"),
                    F.coalesce("split", F.lit("all")).alias("split"),
                    "n_rows", "n_negative", "n_positive"))
    # The nine report cells exist even when a corpus or split has no rows.
    cells = spark.createDataFrame(
        [(c, s) for c in ("polar", "rated", "all") for s in ("train", "test", "all")],
        "corpus string, split string")
    full = cells.join(grid, ["corpus", "split"], "left")
    counts_of = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                 for c in ("n_rows", "n_negative", "n_positive")]
    return full.select(
        "corpus", "split", *counts_of,
        F.try_divide(F.col("n_negative").cast("double"), F.col("n_rows")).alias("negative_share"))


def conflicting_corpus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts labelled both positive and negative across the corpora."""
    rows = labelled_corpora(spark, tables_dir).filter(F.col("text") != "")
    per_text = rows.groupBy("text").agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"),
        F.count_distinct("doc_id").alias("n_ids"))
    return (per_text.filter((F.col("n_negative") > 0) & (F.col("n_positive") > 0))
            .select("text", F.col("n_negative").cast("long"), F.col("n_positive").cast("long"),
                    F.col("n_ids").cast("long")))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training label numbering: 0.0 for the more frequent label, ties by label text.

    Training needs both labels; the job fails where only one is present.
    """
    train = labelled_corpora(spark, tables_dir).filter(C.holdout_split("doc_id") == "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    w = Window.orderBy(F.col("n_train").desc(), F.col("label").cast("string"))
    both = F.count("*").over(Window.partitionBy()) > 1
    number = F.when(both, (F.row_number().over(w) - 1).cast("double")).otherwise(
        F.raise_error(F.lit("the training rows have one label only")).cast("double"))
    return counts.select("label", F.col("n_train").cast("long"), number.alias("label_index"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.

_POLAR_ROWS = """
SELECT post_id AS doc_id, coalesce(text, '') AS text,
       CAST(CASE source_file WHEN 'positive.csv' THEN 1 WHEN 'negative.csv' THEN 0 END AS INTEGER)
         AS label,
       source_file AS source
FROM polar_posts WHERE source_file IN ('positive.csv', 'negative.csv')
"""

_RATING_VALUES = """
SELECT text_id, text, rating AS rating_raw,
       CASE WHEN regexp_full_match(regexp_replace(rating, '^$WS+|$WS+$', '', 'g'),
                                   '[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?|(?i:nan)')
            THEN CAST(regexp_replace(rating, '^$WS+|$WS+$', '', 'g') AS DOUBLE) END AS rating_value
FROM rated_texts
"""

_RATING_LABELS = f"""
SELECT *, CAST(CASE WHEN rating_value IS NULL OR rating_value = 0 THEN NULL
                    WHEN rating_value < 0 THEN 0 ELSE 1 END AS INTEGER) AS label
FROM ({_RATING_VALUES})
"""

_CORPORA = f"""
SELECT doc_id, 'polar' AS corpus, label, text FROM ({_POLAR_ROWS})
UNION ALL
SELECT text_id AS doc_id, 'rated' AS corpus, label, text FROM ({_RATING_LABELS})
WHERE label IS NOT NULL AND text IS NOT NULL
"""

_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(doc_id AS VARCHAR)), 1, 8)) AS BIGINT)"
          " % 100 < 70 THEN 'train' ELSE 'test' END")

POLAR_CORPUS_SQL = _POLAR_ROWS

RATED_CORPUS_SQL = with_sql_classes(f"""
SELECT text_id AS doc_id, text, label FROM ({_RATING_LABELS})
WHERE label IS NOT NULL AND text IS NOT NULL
""")

APPENDED_TWICE_SQL = f"""
SELECT doc_id, text, label FROM ({_POLAR_ROWS})
UNION ALL
SELECT doc_id, text, label FROM ({_POLAR_ROWS})
"""

RATING_LABELS_SQL = with_sql_classes(f"""
SELECT text_id, rating_raw, rating_value, label FROM ({_RATING_LABELS})
""")

RATING_OUTCOMES_SQL = with_sql_classes(f"""
SELECT CASE WHEN rating_value IS NULL THEN 'unreadable' WHEN rating_value = 0 THEN 'neutral'
            WHEN text IS NULL THEN 'null_text' ELSE 'label_' || CAST(label AS VARCHAR) END AS outcome,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({_RATING_LABELS}) GROUP BY 1
""")

POST_TIMES_SQL = with_sql_classes("""
WITH p AS (SELECT DISTINCT post_id, regexp_replace(posted_raw, '^$WS+|$WS+$', '', 'g') AS raw
           FROM polar_posts)
SELECT post_id,
       CASE WHEN regexp_full_match(raw, '[0-9]{1,12}') THEN to_timestamp(CAST(raw AS BIGINT)) END
         AS posted_at,
       CASE WHEN raw IS NULL OR raw = '' THEN 'missing'
            WHEN regexp_full_match(raw, '[0-9]{1,12}') THEN 'ok' ELSE 'invalid' END AS status
FROM p
""")

CLASS_FILE_TEXTS_SQL = """
SELECT nullif(text, '') AS text,
       CAST(CASE source_file WHEN 'positive.csv' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM polar_posts WHERE source_file IN ('positive.csv', 'negative.csv')
"""

CSV_ROUNDTRIP_SQL = """
SELECT scrape_id, nullif(comment, '') AS comment FROM video_comments
"""

HOLDOUT_SPLIT_SQL = with_sql_classes(f"""
SELECT doc_id, {_SPLIT} AS split FROM (SELECT DISTINCT doc_id FROM ({_CORPORA}))
""")

LABEL_BALANCE_SQL = with_sql_classes(f"""
WITH rows AS (SELECT corpus, {_SPLIT} AS split, label FROM ({_CORPORA})),
cells AS (SELECT c.corpus, s.split FROM (VALUES ('polar'), ('rated'), ('all')) c(corpus),
                                        (VALUES ('train'), ('test'), ('all')) s(split))
SELECT c.corpus, c.split, CAST(count(r.label) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.label = 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE r.label = 1) AS BIGINT) AS n_positive,
       CASE WHEN count(r.label) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE r.label = 0) / count(r.label) END AS negative_share
FROM cells c LEFT JOIN rows r
  ON (c.corpus = 'all' OR c.corpus = r.corpus) AND (c.split = 'all' OR c.split = r.split)
GROUP BY c.corpus, c.split
""")

CONFLICTING_LABELS_SQL = with_sql_classes(f"""
SELECT text, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CAST(count(DISTINCT doc_id) AS BIGINT) AS n_ids
FROM ({_CORPORA}) WHERE text <> ''
GROUP BY text HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0
""")

LABEL_INDEX_SQL = with_sql_classes(f"""
WITH c AS (SELECT label, count(*) AS n_train FROM ({_CORPORA}) WHERE {_SPLIT} = 'train'
           GROUP BY label)
SELECT label, CAST(n_train AS BIGINT) AS n_train,
       CAST(row_number() OVER (ORDER BY n_train DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE)
         AS label_index
FROM c
""")
