"""Structured Streaming versions of the store and scoring jobs.

Scraped rows arrive as files; each job reads them with ``readStream`` and keeps
its progress and state in a checkpoint folder, so it can be stopped and
restarted at any point.

* De-duplication (of scrape ids, or of comment texts for the store) is Spark's
  stateful ``dropDuplicates``: the seen keys live in the checkpointed state
  store, so a key delivered again, in the same or a later batch, is dropped.
* The text chain and scoring need a regroup by key, which a streaming plan
  cannot express in append mode, so each micro-batch runs the batch code in
  ``foreachBatch``.  Each batch writes its own ``batch_id=N`` partition with
  dynamic partition overwrite: a batch replayed after a restart (same input,
  same state) rewrites the same partition, so sinks are exactly-once.
* The hourly report reads the score sink as a second stream, whose watermark closes
  hours.  Rows for closed hours are still in the sink, and are counted apart.
* Score distributions are kept as counts per cell of a fine grid, which add up over batches.
* Seen keys are held in RocksDB, on disk, so they may outgrow an executor's memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from commentlens.functions.stats import grid_counts, grid_density
from commentlens.operators.scoring import score_lemmas
from commentlens.operators.store import read_store
from commentlens.plans.inputs import DEFAULT_MODEL, Inputs, is_negative
from commentlens.plans.report_jobs import scored_sql
from commentlens.session import shared_dir
from commentlens.sources.tables import table_path


FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORE_SCHEMA = "scrape_id long, video_id string, posted_at timestamp, negative_proba double, batch_id int"
CELL_SCHEMA = "video_id string, cell long, n long, total double, low double, high double, batch_id int"
HOUR_SCHEMA = "video_id string, hour_start timestamp, n_comments long, n_negative long"


def table_stream_path(tables_dir: str, name: str) -> str:
    """A file-stream source path for one stored table.

    A file stream reads a folder (or glob); a table stored as a single file is
    addressed by a glob matching just that file.
    """
    path = table_path(tables_dir, name)
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"


def comment_stream(spark: SparkSession, source: str, schema,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Scraped rows read as a stream of files, at most ``files_per_batch`` files per batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _run(spark: SparkSession, output: DataStreamWriter, checkpoint: str, runs: int) -> None:
    """Run a stream to the end of the available input ``runs`` times; every run
    after the first is a restart from the checkpoint."""
    conf = spark.conf
    before = conf.get(STATE_STORE)
    for _ in range(runs):
        conf.set(STATE_STORE, ROCKSDB)
        try:
            query = output.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        finally:
            conf.set(STATE_STORE, before)
        query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What batches have written to ``path`` so far; no rows before the first."""
    table = read_store(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def keep_store(spark: SparkSession, source: str, schema, base: str, runs: int = 2,
               files_per_batch: int = FILES_PER_BATCH) -> str:
    """Keep the unique comment store at ``base/store`` up to date from the stream."""
    store = os.path.join(base, "store")
    c = F.col("comment")
    texts = (comment_stream(spark, source, schema, files_per_batch)
             .filter(c.isNotNull() & (c != "")).select("comment")
             .dropDuplicates(["comment"]))
    _run(spark, texts.writeStream.foreachBatch(lambda df, bid: _write_batch(df, store, bid)),
         os.path.join(base, "checkpoint"), runs)
    return store


def keep_score_sink(spark: SparkSession, inp: Inputs, source: str, base: str,
                    model_tag: str = DEFAULT_MODEL, runs: int = 2,
                    files_per_batch: int = FILES_PER_BATCH,
                    after_batch: Callable[[DataFrame, int], None] | None = None) -> str:
    """Score each newly seen scrape id once and append it to ``base/scores``.

    ``after_batch`` is called with a batch's stored scores and its number; it may be called
    again for the last batch after a stop, with the same rows.
    """
    sink = os.path.join(base, "scores")
    model = inp.model(model_tag)
    rows = comment_stream(spark, source, inp.comments.schema, files_per_batch).dropDuplicates(["scrape_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        lem = inp.lemmas_of(batch, "comment", "scrape_id", ["video_id", "posted_at"])
        scored = score_lemmas(lem, model).select(
            "scrape_id", "video_id", "posted_at", "negative_proba")
        _write_batch(scored, sink, batch_id)
        if after_batch:
            after_batch(_stored(spark, sink, SCORE_SCHEMA).filter(F.col("batch_id") == batch_id), batch_id)

    _run(spark, rows.writeStream.foreachBatch(handle), os.path.join(base, "checkpoint"), runs)
    return sink


def streaming_comment_store(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The unique comment store kept from the scraped rows read as a stream,
    including a restart from the checkpoint."""
    base = out_dir or shared_dir(spark, "stream-store")
    schema = Inputs(spark, tables_dir).comments.schema
    store = keep_store(spark, table_stream_path(tables_dir, "video_comments"), schema, base)
    return spark.read.parquet(store).select("comment")


def streaming_score_sink(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Every scrape id scored once into the sink, across restarts."""
    inp = Inputs(spark, tables_dir)
    base = out_dir or shared_dir(spark, "stream-scores")
    sink = keep_score_sink(spark, inp, table_stream_path(tables_dir, "video_comments"), base)
    return spark.read.parquet(sink).select("scrape_id", "video_id", "negative_proba")


def streaming_video_negativity(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Per video negative share maintained as scraped rows stream in.

    Each batch scores its new scrape ids and writes per-video counts for that
    batch; the report adds up the per-batch counts (one small row per video
    and batch), so no batch is counted twice and no earlier row is re-read.
    """
    inp = Inputs(spark, tables_dir)
    base = out_dir or shared_dir(spark, "stream-videos")
    counts = os.path.join(base, "video_counts")
    model = inp.model()
    rows = (comment_stream(spark, table_stream_path(tables_dir, "video_comments"),
                           inp.comments.schema)
            .dropDuplicates(["scrape_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_lemmas(inp.lemmas_of(batch, "comment", "scrape_id", ["video_id"]), model)
        per_video = scored.groupBy("video_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(is_negative(), 1)).alias("n_negative"))
        _write_batch(per_video, counts, batch_id)

    _run(spark, rows.writeStream.foreachBatch(handle), os.path.join(base, "checkpoint"), runs=2)
    total = spark.read.parquet(counts).groupBy("video_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_negative").alias("n_negative"))
    return total.select("video_id", F.col("n_rows").cast("long"), F.col("n_negative").cast("long"),
                        (F.col("n_negative") / F.col("n_rows")).alias("negative_share"))


def keep_score_distribution(spark: SparkSession, inp: Inputs, source: str, base: str, runs: int = 2,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per video the numbers of a score violin, from cell counts that each batch adds for its new rows."""
    cells = os.path.join(base, "cells")

    def count_cells(scores: DataFrame, batch_id: int) -> None:
        _write_batch(grid_counts(scores, "negative_proba", ["video_id"]), cells, batch_id)

    keep_score_sink(spark, inp, source, base, runs=runs, files_per_batch=files_per_batch, after_batch=count_cells)
    return grid_density(_stored(spark, cells, CELL_SCHEMA), ["video_id"])


def streaming_score_distribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each video's score violin, kept up to date as scraped rows stream in.

    Earlier scores are never read again.  Bandwidth and density have the error that
    ``grid_density`` states; all else is exact.
    """
    base = out_dir or shared_dir(spark, "stream-distribution")
    return keep_score_distribution(spark, Inputs(spark, tables_dir), table_stream_path(tables_dir, "video_comments"), base)


def keep_hourly_counts(spark: SparkSession, inp: Inputs, source: str, base: str,
                       lateness: str = "1 day", runs: int = 2,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per video and posting hour: comments, negative ones, late ones, and whether the hour is closed.

    The scores that a call adds are counted together, after which hours that end by the latest
    posting time less ``lateness`` close: their counts are written to ``base/closed`` once and stay.
    ``n_comments`` and ``n_negative`` count the rows that came before their hour closed, ``n_late``
    those after it; ``n_comments`` and ``n_late`` add up to all rows with a posting time.  An hour
    that only late rows have shows as open until a later hour closes.
    """
    closed = os.path.join(base, "closed")
    sink = keep_score_sink(spark, inp, source, base, runs=runs, files_per_batch=files_per_batch)

    def hourly(scores: DataFrame) -> DataFrame:
        return scores.groupBy("video_id", F.window("posted_at", "1 hour").alias("hour")).agg(
            F.count("*").alias("n_comments"), F.count_if(is_negative()).alias("n_negative"),
        ).select("video_id", F.col("hour.start").alias("hour_start"), "n_comments", "n_negative")

    scores = spark.readStream.schema(SCORE_SCHEMA).parquet(sink).withWatermark("posted_at", lateness)
    _run(spark, hourly(scores).writeStream.format("parquet").option("path", closed),
         os.path.join(base, "closed-checkpoint"), runs)

    in_time = _stored(spark, closed, HOUR_SCHEMA)
    is_closed = F.coalesce(F.col("hour_start") <= in_time.select(F.max("hour_start")).scalar(), F.lit(False))
    kept = in_time.select("video_id", "hour_start", F.col("n_comments").alias("_n"), F.col("n_negative").alias("_negative"))
    counted = lambda total, kept_count: F.when(F.col("closed"), F.coalesce(kept_count, F.lit(0))).otherwise(F.col(total))
    return (hourly(_stored(spark, sink, SCORE_SCHEMA)).withColumn("closed", is_closed)
            .join(kept, ["video_id", "hour_start"], "left")
            .select("video_id", "hour_start", counted("n_comments", "_n").alias("n_comments"),
                    counted("n_negative", "_negative").alias("n_negative"),
                    (F.col("n_comments") - counted("n_comments", "_n")).alias("n_late"), "closed"))


def streaming_hourly_negativity(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None,
                                lateness: str = "1 day") -> DataFrame:
    """Negative comments per video and posting hour, counted as scraped rows stream in.

    Hours that may still get rows are returned as open.  Rows without a posting time have no
    hour and are not counted.
    """
    inp = Inputs(spark, tables_dir)
    base = out_dir or shared_dir(spark, "stream-hourly")
    return keep_hourly_counts(spark, inp, table_stream_path(tables_dir, "video_comments"), base, lateness)


# Reference SQL (DuckDB, tables as views by name): a stream over the whole table
# ends where the batch jobs over that table are.

STREAMED_STORE_SQL = """
SELECT DISTINCT comment FROM video_comments WHERE comment IS NOT NULL AND comment <> ''
"""

STREAMED_SCORES_SQL = scored_sql("SELECT scrape_id, video_id, negative_proba FROM scores")

STREAMED_VIDEO_NEGATIVITY_SQL = scored_sql("""
SELECT video_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE negative_proba > 0.5) AS BIGINT) AS n_negative,
       count(*) FILTER (WHERE negative_proba > 0.5) / count(*) AS negative_share
FROM scores GROUP BY video_id
""")
