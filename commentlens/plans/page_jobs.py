"""Jobs over stored video pages: extraction, audits, CSV export and the store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import flatten_whitespace as flat_ws
from commentlens.functions.text import is_blank, strip_ws
from commentlens.operators.comments import distinct_scrapes
from commentlens.operators.scoring import score_lemmas
from commentlens.operators.store import read_store, store_unique
from commentlens.plans.inputs import Inputs, is_negative
from commentlens.plans.report_jobs import negativity_summary
from commentlens.session import materialize, shared_dir
from commentlens.sources.pages import extract_comments, page_threads
from commentlens.sources.tables import read_table
from commentlens.sources.textfiles import read_csv_header, write_csv


def extract_thread_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comment per thread block of every stored page, with its author, in page order.

    A page stored in two identical rows counts once.  Pages are parsed where they are read, so
    only the comments are moved to drop the repeats, never the markup.
    """
    comments = extract_comments(read_table(spark, tables_dir, "comment_pages"))
    return distinct_scrapes(comments, ["page_id", "pos"]).select(comments.columns)


def page_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: threads found, those without a body or an author, and those extracted."""
    pages = read_table(spark, tables_dir, "comment_pages")
    threads = page_threads(pages).select("page_id", "pos", "has_body", "has_author").distinct()
    counts = threads.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_threads"),
        F.count(F.when(~F.col("has_body"), 1)).alias("n_without_body"),
        F.count(F.when(~F.col("has_author"), 1)).alias("n_without_author"))
    out = pages.select("page_id", "video_id").distinct().join(counts, "page_id", "left")
    zero = F.lit(0)
    n_threads = F.coalesce("n_threads", zero)
    n_no_body = F.coalesce("n_without_body", zero)
    return out.select(
        "page_id", "video_id", n_threads.cast("int").alias("n_threads"),
        n_no_body.cast("int").alias("n_without_body"),
        F.coalesce("n_without_author", zero).cast("int").alias("n_without_author"),
        (n_threads - n_no_body).cast("int").alias("n_extracted"))


def export_page_comments_csv(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Extract comments, flatten their white space, write them as CSV with a
    header and no index column, and return the rows read back from the file."""
    path = os.path.join(out_dir or shared_dir(spark, "page-export"), "comments")
    comments = extract_thread_comments(spark, tables_dir).select(
        "page_id", "pos", flat_ws("comment").alias("comment"))
    write_csv(comments, path)
    return read_csv_header(spark, path, schema="page_id bigint, pos int, comment string")


def ingest_pages_to_store(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The scraper's job on stored pages: extract every thread's comment, store
    the texts uniquely and export all extracted comments as CSV (page order)."""
    base = out_dir or shared_dir(spark, "ingest")
    store = os.path.join(base, "comment_store")
    export = os.path.join(base, "export")
    comments = materialize(extract_thread_comments(spark, tables_dir))
    store_unique(comments, store)
    write_csv(comments.orderBy("page_id", "pos").select("comment"), export)
    return read_store(spark, store)


def page_scrape_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: distinct stripped comments only on pages, only scraped, or both."""
    def side(df: DataFrame, flag: str) -> DataFrame:
        return (df.filter(~is_blank("comment"))
                .select("video_id", strip_ws("comment").alias("comment"))
                .distinct().withColumn(flag, F.lit(1)))

    pages = side(extract_thread_comments(spark, tables_dir), "_p")
    scraped = side(Inputs(spark, tables_dir).comments, "_s")
    both = pages.join(scraped, ["video_id", "comment"], "full")
    return both.groupBy("video_id").agg(
        F.count(F.when(F.col("_s").isNull(), 1)).cast("long").alias("n_pages_only"),
        F.count(F.when(F.col("_p").isNull(), 1)).cast("long").alias("n_scrape_only"),
        F.count(F.when(F.col("_p").isNotNull() & F.col("_s").isNotNull(), 1))
        .cast("long").alias("n_both"))


def page_comment_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (video_id, comment) pairs of the pages, comment not only white space."""
    return (extract_thread_comments(spark, tables_dir)
            .filter(~is_blank("comment")).select("video_id", "comment").distinct())


def pages_to_negativity_report(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """From stored pages to each video's negative share in one job: extract,
    store uniquely, de-duplicate, score with a published model, aggregate."""
    inp = Inputs(spark, tables_dir)
    base = out_dir or shared_dir(spark, "page-report")
    comments = materialize(page_comment_set(spark, tables_dir).withColumn("row", F.monotonically_increasing_id()))
    store_unique(comments, os.path.join(base, "comment_store"))
    lem = inp.lemmas_of(comments, "comment", "row")
    report = negativity_summary(score_lemmas(lem, inp.model()), ["video_id"], with_mean=False)
    path = os.path.join(base, "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reply_negativity_by_video(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per video with comments: how many comments and replies its pages hold, and the negative share of each.

    The first text of a thread is its comment, every further one a reply.  Equal texts of a
    video count once among its comments and once among its replies.
    """
    inp = Inputs(spark, tables_dir)
    threads = page_threads(read_table(spark, tables_dir, "comment_pages"))
    of_thread = F.concat(
        F.array(F.struct(F.lit(False).alias("reply"), F.col("comment").alias("text"))),
        F.transform("replies", lambda text: F.struct(F.lit(True).alias("reply"), text.alias("text"))))
    texts = threads.select("video_id", F.inline(of_thread)).filter(~is_blank("text")).distinct()
    texts = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    scored = score_lemmas(inp.lemmas_of(texts, "text", "row", ["video_id", "reply"]), inp.model())
    negative = is_negative(threshold=threshold)
    counts = scored.groupBy("video_id").agg(
        F.count_if(~F.col("reply")).alias("n_comments"), F.count_if("reply").alias("n_replies"),
        F.count_if(~F.col("reply") & negative).alias("bad_comments"),
        F.count_if(F.col("reply") & negative).alias("bad_replies"))
    return counts.filter("n_comments > 0").select(
        "video_id", "n_comments", "n_replies", F.expr("bad_comments / n_comments").alias("comment_share"),
        F.expr("try_divide(bad_replies, n_replies)").alias("reply_share"))
