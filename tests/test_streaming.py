"""Streaming jobs over scraped rows split into several files, with restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commentlens.functions.stats import kernel_density
from commentlens.operators.scoring import score_lemmas
from commentlens.plans.inputs import Inputs
from commentlens.streaming import jobs
from commentlens.streaming.jobs import keep_hourly_counts, keep_score_distribution, keep_score_sink, keep_store
from tests.test_stats import assert_density_within_bounds


def _split_into_files(spark, rows, folder, parts):
    """Write ``rows`` as ``parts`` files, each holding a slice of the scrape ids;
    the last file repeats the first slice, as a re-delivery would."""
    ordered = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy("scrape_id")))
    for k in range(1, parts + 1):
        (ordered.filter(F.col("_part") == k).drop("_part")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch-{k}")))
    (ordered.filter(F.col("_part") == 1).drop("_part")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch-{parts + 1}")))


def _incoming(folder):
    return os.path.join(folder, "batch-*")


def test_score_sink_is_exactly_once_across_restarts(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    files = str(tmp_path / "incoming")
    _split_into_files(spark, inp.comments, files, 3)
    base = str(tmp_path / "sink")
    keep_score_sink(spark, inp, _incoming(files), base, runs=1, files_per_batch=1)
    keep_score_sink(spark, inp, _incoming(files), base, runs=1, files_per_batch=1)  # restart: nothing new
    sink = spark.read.parquet(os.path.join(base, "scores"))
    assert sink.count() == sink.select("scrape_id").distinct().count()
    assert sink.select("batch_id").distinct().count() >= 3
    want = score_lemmas(inp.comment_lemmas(), inp.model()).select("scrape_id", "negative_proba")
    got = sink.select("scrape_id", "negative_proba")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_store_stream_matches_batch_store(spark, sf001, tmp_path):
    inp = Inputs(spark, sf001)
    files = str(tmp_path / "incoming")
    _split_into_files(spark, inp.comments, files, 4)
    base = str(tmp_path / "store")
    store = keep_store(spark, _incoming(files), inp.comments.schema, base, runs=2)
    got = spark.read.parquet(store).select("comment")
    want = (inp.comments.select("comment")
            .filter(F.col("comment").isNotNull() & (F.col("comment") != "")).distinct())
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _stop_in_second_batch(monkeypatch, table):
    """Make the job fail right after its second batch has written ``table``."""
    write = jobs._write_batch

    def write_and_stop(rows, path, batch_id):
        write(rows, path, batch_id)
        if batch_id == 1 and os.path.basename(path) == table:
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "_write_batch", write_and_stop)


def test_hours_close_by_the_watermark_and_count_every_dated_row(spark, data_root, tmp_path, monkeypatch):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    files, base = str(tmp_path / "incoming"), str(tmp_path / "hours")
    _split_into_files(spark, inp.comments, files, 3)
    keep = lambda: keep_hourly_counts(spark, inp, _incoming(files), base, runs=1, files_per_batch=1)
    with monkeypatch.context() as patch:
        _stop_in_second_batch(patch, "scores")
        with pytest.raises(Exception, match="stopped"):
            keep()
    first = keep().agg(F.sum("n_comments"), F.sum("n_late")).first()
    dated = inp.comments.filter("posted_at is not null").dropDuplicates(["scrape_id"])
    assert (first[0], first[1]) == (dated.count(), 0)

    again = inp.comments.limit(200).withColumn("scrape_id", -F.col("scrape_id") - 1)
    again.coalesce(1).write.parquet(os.path.join(files, "batch-new"))
    hours = keep()
    limit = dated.agg(F.max("posted_at") - F.expr("interval 1 day")).first()[0]
    hour_end = F.date_trunc("hour", "posted_at") + F.expr("interval 1 hour")
    late = spark.read.parquet(os.path.join(files, "batch-new")).filter("posted_at is not null").dropDuplicates(["scrape_id"])
    n_new, n_late = late.count(), late.filter(hour_end <= F.lit(limit)).count()
    total = hours.agg(F.sum("n_comments"), F.sum("n_late"), F.count_if("closed"), F.count_if(~F.col("closed"))).first()
    assert (total[0], total[1]) == (dated.count() + n_new - n_late, n_late) and n_late > 0
    assert total[2] > 0 and total[3] > 0


def test_score_distribution_keeps_its_bounds_over_batches_and_a_stop(spark, data_root, tmp_path, monkeypatch):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    files, base = str(tmp_path / "incoming"), str(tmp_path / "violins")
    _split_into_files(spark, inp.comments, files, 3)
    keep = lambda: keep_score_distribution(spark, inp, _incoming(files), base, runs=1, files_per_batch=1)
    with monkeypatch.context() as patch:
        _stop_in_second_batch(patch, "cells")
        with pytest.raises(Exception, match="stopped"):
            keep()
    exact = kernel_density(score_lemmas(inp.comment_lemmas(), inp.model()), "negative_proba", "video_id")
    assert_density_within_bounds(keep().collect(), exact.collect(), "video_id")


def test_streams_without_rows_give_empty_reports(spark, data_root, tmp_path):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    source = str(tmp_path / "incoming" / "batch-1")
    inp.comments.limit(0).write.parquet(source)
    assert keep_hourly_counts(spark, inp, source, str(tmp_path / "hours"), runs=1).count() == 0
    assert keep_score_distribution(spark, inp, source, str(tmp_path / "violins"), runs=1).count() == 0
