"""Jobs of the text chain: cleaning, stop words, tokens, lemmas and lexicon checks.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.functions import text as T
from commentlens.functions.hashing import explode_sparse, hashed_tf, term_buckets, term_buckets_sql
from commentlens.operators.comments import repeat_per_row, token_count
from commentlens.operators.lemmas import lemmatize
from commentlens.plans.inputs import Inputs
from commentlens.session import materialize


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only letters of the default Cyrillic alphabet, every other run of
    characters becoming one space, then lower-case; one row per scraped row."""
    vc = Inputs(spark, tables_dir).comments
    return vc.select("scrape_id", T.clean_text("comment").alias("cleaned"))


def flatten_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim each comment, collapse white space in each line, join lines with one space."""
    vc = Inputs(spark, tables_dir).comments
    return vc.select("scrape_id", T.flatten_whitespace("comment").alias("flat"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop stop words from the cleaned text, keeping order and repeats."""
    inp = Inputs(spark, tables_dir)
    return inp.comments.select(
        "scrape_id", T.remove_stopwords(T.clean_text("comment"), inp.stopwords).alias("kept"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case each raw comment and split it at white space."""
    vc = Inputs(spark, tables_dir).comments
    return vc.select("scrape_id", T.tokenize("comment").alias("tokens"))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop digit-led tokens and stop words from each comment's tokens."""
    inp = Inputs(spark, tables_dir)
    return inp.comments.select(
        "scrape_id", T.filter_tokens(T.tokenize("comment"), inp.stopwords).alias("tokens"))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every token of every scraped row by its preferred lemma.

    Repeated rows share a scrape id and are copies, so the lookup runs once per
    scrape id and the result is repeated as often as the row was delivered.
    """
    inp = Inputs(spark, tables_dir)
    rows = inp.distinct_comments(columns=["comment"]).select(
        "scrape_id", T.tokenize("comment").alias("tokens"))
    out = lemmatize(rows, "tokens", "scrape_id", inp.lexicon)
    return repeat_per_row(out.select("scrape_id", "lemmas"), inp.comments, "scrape_id")


def comment_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole text chain on every distinct scraped comment."""
    return (Inputs(spark, tables_dir).comment_lemmas()
            .select("scrape_id", "video_id", "lemmas", "n_tokens"))


def lexicon_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms with two or more distinct lemmas at their best (lowest) rank."""
    lex = (Inputs(spark, tables_dir).lexicon.filter(F.col("lemma").isNotNull())
           .select("form", "lemma", "rank").distinct())
    per_form = lex.groupBy("form").agg(
        F.min("rank").alias("best_rank"),
        F.count(F.lit(1)).alias("n_readings"),
        F.collect_list(F.struct("rank", "lemma")).alias("_readings"))
    best = F.array_sort(F.transform(
        F.filter("_readings", lambda r: r["rank"] == F.col("best_rank")), lambda r: r["lemma"]))
    return (per_form.withColumn("lemmas", best)
            .filter(F.size("lemmas") >= 2)
            .select("form", F.col("best_rank").cast("int").alias("best_rank"), "lemmas",
                    F.col("n_readings").cast("long").alias("n_readings")))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, the share of chain tokens (before lemmatising) the lexicon knows."""
    inp = Inputs(spark, tables_dir)
    known = (inp.lexicon.filter(F.col("lemma").isNotNull())
             .select(F.col("form").alias("_token")).distinct()
             .withColumn("_known", F.lit(1)))
    tokens = inp.comment_set().select(
        "video_id", F.explode_outer(T.chain_tokens("comment", inp.stopwords, inp.alphabet))
        .alias("_token"))
    counted = (tokens.join(known, "_token", "left")
               .groupBy("video_id")
               .agg(F.count("_token").alias("n_tokens"),
                    F.count("_known").alias("n_known")))
    return counted.select(
        "video_id", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"),
        F.try_divide(F.col("n_known").cast("double"), F.col("n_tokens")).alias("coverage"))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma counts per comment and hash bucket (of 2,048); collisions add."""
    lem = Inputs(spark, tables_dir).comment_lemmas().select("scrape_id", "lemmas")
    return (hashed_tf(lem, "lemmas", "_tf")
            .select("scrape_id", explode_sparse("_tf", "bucket", "tf"))
            .select("scrape_id", F.col("bucket").cast("int"), F.col("tf").cast("double")))


def distinct_lemmas(inp: Inputs) -> DataFrame:
    """The distinct lemmas of all distinct scraped comments."""
    return (inp.comment_lemmas()
            .select(F.explode("lemmas").alias("lemma")).distinct())


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct comment lemmas."""
    lemmas = term_buckets(distinct_lemmas(Inputs(spark, tables_dir)), "lemma")
    return (lemmas.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_lemmas"),
                 F.array_sort(F.collect_list("lemma")).alias("lemmas"))
            .filter(F.col("n_lemmas") >= 2)
            .select(F.col("bucket").cast("int"), F.col("n_lemmas").cast("long"), "lemmas"))


def tfidf_batch_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of the comments with idf fitted on those same comments.

    idf = ln((N + 1) / (df + 1)) with N the number of distinct comments (empty
    ones too) and df the comments with the bucket; no normalisation.

    The counts, df and N all need the lemma chain, so its hashed result is stored once.
    df has at most one row per bucket, so it is broadcast at any data size.
    """
    lem = Inputs(spark, tables_dir).comment_lemmas().select("scrape_id", "lemmas")
    hashed = materialize(hashed_tf(lem, "lemmas", "_tf").select("scrape_id", "_tf"), "term-counts")
    tf = hashed.select("scrape_id", explode_sparse("_tf", "bucket", "tf"))
    n_docs = hashed.select(F.count(F.lit(1))).scalar()
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((n_docs + 1) / (F.col("_df") + 1))
    return (tf.join(F.broadcast(doc_freq), "bucket")
            .select("scrape_id", F.col("bucket").cast("int"),
                    (F.col("tf") * idf).cast("double").alias("tfidf")))


def lemma_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every lemma of the comment set: comments using it and occurrences."""
    lem = Inputs(spark, tables_dir).comment_set_lemmas()
    per_comment = (lem.select("scrape_id", F.explode("lemmas").alias("lemma"))
                   .groupBy("scrape_id", "lemma").agg(F.count(F.lit(1)).alias("_k")))
    return (per_comment.groupBy("lemma")
            .agg(F.count(F.lit(1)).alias("n_comments"), F.sum("_k").alias("n_occurrences"))
            .select("lemma", F.col("n_comments").cast("long"),
                    F.col("n_occurrences").cast("long")))


def approx_top_lemmas(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent lemmas over the comment set, with their counts.

    Counts are aggregated map-side per lemma, so the shuffle carries at most one
    partial count per lemma and task; the top ``k`` is a distributed take-ordered.
    The counts are exact, which meets any stated error bound.
    """
    lem = Inputs(spark, tables_dir).comment_set_lemmas()
    counts = (lem.select(F.explode("lemmas").alias("lemma"))
              .groupBy("lemma").agg(F.count(F.lit(1)).alias("n_estimate")))
    top = counts.orderBy(F.col("n_estimate").desc(), F.col("lemma")).limit(k)
    w = Window.orderBy(F.col("n_estimate").desc(), F.col("lemma"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "lemma",
                      F.col("n_estimate").cast("long"))


def tokenless_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, comments left with no word by the chain (scored by the intercept)."""
    inp = Inputs(spark, tables_dir)
    cs = inp.comment_set().withColumn("n_tokens", token_count("comment", inp.stopwords, inp.alphabet))
    agg = cs.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("n_tokens") == 0, 1)).alias("n_tokenless"))
    return agg.select("video_id", F.col("n_comments").cast("long"),
                      F.col("n_tokenless").cast("long"),
                      (F.col("n_tokenless") / F.col("n_comments")).alias("tokenless_share"))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
with_sql_classes = T.with_sql_classes

# The lemma chain of every distinct scraped row, as shared steps: distinct rows,
# the stop list, the preferred lemma per form, chain tokens with positions.
CHAIN_CTES = """
stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE lang = 'ru'),
best AS (SELECT form, first(lemma ORDER BY rank, lemma) AS lemma
         FROM lexicon WHERE lemma IS NOT NULL GROUP BY form),
rows AS (SELECT DISTINCT * FROM video_comments),
chain AS (
  SELECT r.scrape_id, r.video_id,
         list_filter(regexp_split_to_array(
             lower(regexp_replace(coalesce(r.comment, ''), '[^$ALPHA]+', ' ', 'g')), ' '),
           lambda t: t <> '' AND NOT list_contains(stop.words, t)
                     AND NOT regexp_matches(t, '^[0-9]')) AS tokens
  FROM rows r, stop),
positions AS (
  SELECT scrape_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM chain),
lemma_lists AS (
  SELECT c.scrape_id, c.video_id,
         coalesce((SELECT list(coalesce(b.lemma, p.token) ORDER BY p.pos)
                   FROM positions p LEFT JOIN best b ON b.form = p.token
                   WHERE p.scrape_id = c.scrape_id), []) AS lemmas
  FROM chain c)
"""

CLEANED_COMMENTS_SQL = with_sql_classes("""
SELECT scrape_id, lower(regexp_replace(coalesce(comment, ''), '[^$ALPHA]+', ' ', 'g')) AS cleaned
FROM video_comments
""")

FLATTENED_COMMENTS_SQL = with_sql_classes("""
SELECT scrape_id,
       CASE WHEN comment IS NULL THEN NULL ELSE array_to_string(list_transform(
         string_split(regexp_replace(comment, '^$WS+|$WS+$', '', 'g'), chr(10)),
         lambda l: regexp_replace(regexp_replace(l, '^$WS+|$WS+$', '', 'g'), '$WS+', ' ', 'g')),
         ' ') END AS flat
FROM video_comments
""")

KEPT_WORDS_SQL = with_sql_classes("""
WITH stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE lang = 'ru')
SELECT scrape_id, array_to_string(list_filter(regexp_split_to_array(
         lower(regexp_replace(coalesce(comment, ''), '[^$ALPHA]+', ' ', 'g')), '$WS+'),
         lambda w: w <> '' AND NOT list_contains(stop.words, w)), ' ') AS kept
FROM video_comments, stop
""")

RAW_TOKENS_SQL = with_sql_classes("""
SELECT scrape_id, list_filter(regexp_split_to_array(lower(coalesce(comment, '')), '$WS+'),
                              lambda t: t <> '') AS tokens
FROM video_comments
""")

FILTERED_TOKENS_SQL = with_sql_classes("""
WITH stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE lang = 'ru')
SELECT scrape_id, list_filter(regexp_split_to_array(lower(coalesce(comment, '')), '$WS+'),
         lambda t: t <> '' AND NOT regexp_matches(t, '^[0-9]')
                   AND NOT list_contains(stop.words, t)) AS tokens
FROM video_comments, stop
""")

COMMENT_LEMMA_LISTS_SQL = with_sql_classes(f"""
WITH {CHAIN_CTES}
SELECT scrape_id, video_id, lemmas, CAST(len(lemmas) AS INTEGER) AS n_tokens FROM lemma_lists
""")

RAW_TOKEN_LEMMAS_SQL = with_sql_classes("""
WITH best AS (SELECT form, first(lemma ORDER BY rank, lemma) AS lemma
              FROM lexicon WHERE lemma IS NOT NULL GROUP BY form),
rows AS (SELECT row_number() OVER () AS rid, scrape_id,
                list_filter(regexp_split_to_array(lower(coalesce(comment, '')), '$WS+'),
                            lambda t: t <> '') AS tokens
         FROM video_comments),
positions AS (SELECT rid, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM rows)
SELECT r.scrape_id,
       coalesce((SELECT list(coalesce(b.lemma, p.token) ORDER BY p.pos)
                 FROM positions p LEFT JOIN best b ON b.form = p.token
                 WHERE p.rid = r.rid), []) AS lemmas
FROM rows r
""")

AMBIGUOUS_FORMS_SQL = """
WITH readings AS (SELECT DISTINCT form, lemma, rank FROM lexicon WHERE lemma IS NOT NULL),
best AS (SELECT form, min(rank) AS best_rank, count(*) AS n_readings FROM readings GROUP BY form)
SELECT b.form, CAST(b.best_rank AS INTEGER) AS best_rank,
       list_sort(list(r.lemma)) AS lemmas, CAST(b.n_readings AS BIGINT) AS n_readings
FROM best b JOIN readings r ON r.form = b.form AND r.rank = b.best_rank
GROUP BY b.form, b.best_rank, b.n_readings
HAVING count(*) >= 2
"""

# The per-video comment set: non-blank comments grouped by video, author and
# stripped text, represented by the earliest scraped row.
COMMENT_SET_CTE = """
comment_set AS (
  SELECT first(scrape_id ORDER BY scraped_at, scrape_id) AS scrape_id, video_id, author,
         stripped AS comment, min(scraped_at) AS scraped_at,
         CAST(count(DISTINCT scrape_id) AS BIGINT) AS n_copies
  FROM (SELECT *, regexp_replace(comment, '^$WS+|$WS+$', '', 'g') AS stripped
        FROM video_comments WHERE comment IS NOT NULL)
  WHERE stripped <> ''
  GROUP BY video_id, author, stripped)
"""

TOKENLESS_COMMENTS_SQL = with_sql_classes(f"""
WITH stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE lang = 'ru'),
{COMMENT_SET_CTE},
counted AS (
  SELECT video_id, len(list_filter(regexp_split_to_array(
             lower(regexp_replace(comment, '[^$ALPHA]+', ' ', 'g')), ' '),
           lambda t: t <> '' AND NOT list_contains(stop.words, t))) AS n_tokens
  FROM comment_set, stop)
SELECT video_id, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE n_tokens = 0) AS BIGINT) AS n_tokenless,
       count(*) FILTER (WHERE n_tokens = 0) / count(*) AS tokenless_share
FROM counted GROUP BY video_id
""")

LEXICON_COVERAGE_SQL = with_sql_classes(f"""
WITH stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE lang = 'ru'),
known AS (SELECT DISTINCT form FROM lexicon WHERE lemma IS NOT NULL),
{COMMENT_SET_CTE},
tokens AS (
  SELECT video_id, unnest(list_filter(regexp_split_to_array(
             lower(regexp_replace(comment, '[^$ALPHA]+', ' ', 'g')), ' '),
           lambda t: t <> '' AND NOT list_contains(stop.words, t))) AS token
  FROM comment_set, stop),
per_video AS (
  SELECT t.video_id, count(*) AS n_tokens, count(k.form) AS n_known
  FROM tokens t LEFT JOIN known k ON k.form = t.token GROUP BY t.video_id)
SELECT v.video_id, CAST(coalesce(n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(n_known, 0) AS BIGINT) AS n_known,
       CASE WHEN coalesce(n_tokens, 0) = 0 THEN NULL ELSE n_known / n_tokens END AS coverage
FROM (SELECT DISTINCT video_id FROM comment_set) v LEFT JOIN per_video p ON p.video_id = v.video_id
""")

LEMMA_DOCUMENT_FREQUENCY_SQL = with_sql_classes(f"""
WITH {CHAIN_CTES},
{COMMENT_SET_CTE},
occ AS (SELECT l.scrape_id, unnest(l.lemmas) AS lemma
        FROM lemma_lists l JOIN comment_set s ON s.scrape_id = l.scrape_id)
SELECT lemma, CAST(count(DISTINCT scrape_id) AS BIGINT) AS n_comments,
       CAST(count(*) AS BIGINT) AS n_occurrences
FROM occ GROUP BY lemma
""")


def bucketed_sql(rest: str) -> str:
    """Reference SQL with the lemma chain, the comment set, every lemma occurrence
    (``lemma_occ``) and the bucket of every lemma (``term_buckets``) as CTEs,
    followed by ``rest`` (more CTEs after a comma, or the final SELECT)."""
    occ = "lemma_occ AS (SELECT scrape_id, unnest(lemmas) AS term FROM lemma_lists)"
    return with_sql_classes(f"WITH {CHAIN_CTES},\n{COMMENT_SET_CTE},\n{occ},\n"
                            f"{term_buckets_sql('lemma_occ')}\n{rest}")


HASHED_TERM_COUNTS_SQL = bucketed_sql("""
SELECT o.scrape_id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
FROM lemma_occ o JOIN term_buckets b ON b.term = o.term GROUP BY o.scrape_id, b.bucket
""")

BUCKET_COLLISIONS_SQL = bucketed_sql("""
SELECT bucket, CAST(count(*) AS BIGINT) AS n_lemmas, list_sort(list(term)) AS lemmas
FROM term_buckets GROUP BY bucket HAVING count(*) >= 2
""")

BATCH_TFIDF_SQL = bucketed_sql("""
SELECT t.scrape_id, t.bucket,
       t.tf * ln(((SELECT count(*) FROM lemma_lists) + 1) / (d.df + 1)) AS tfidf
FROM (SELECT o.scrape_id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
      FROM lemma_occ o JOIN term_buckets b ON b.term = o.term GROUP BY o.scrape_id, b.bucket) t
JOIN (SELECT b.bucket, count(DISTINCT o.scrape_id) AS df
      FROM lemma_occ o JOIN term_buckets b ON b.term = o.term GROUP BY b.bucket) d
  ON d.bucket = t.bucket
""")

TOP_LEMMAS_SQL = with_sql_classes(f"""
WITH {CHAIN_CTES},
{COMMENT_SET_CTE},
counts AS (SELECT lemma, count(*) AS n_estimate
           FROM (SELECT unnest(l.lemmas) AS lemma
                 FROM lemma_lists l JOIN comment_set s ON s.scrape_id = l.scrape_id)
           GROUP BY lemma)
SELECT CAST(row_number() OVER (ORDER BY n_estimate DESC, lemma) AS INTEGER) AS rank, lemma,
       CAST(n_estimate AS BIGINT) AS n_estimate
FROM counts ORDER BY n_estimate DESC, lemma LIMIT 50
""")
