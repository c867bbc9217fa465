"""Jobs over the text dumps of earlier scoring runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.stats import exact_quantiles, kernel_density, wilson_interval
from commentlens.plans.inputs import Inputs, is_negative
from commentlens.session import materialize, shared_dir
from commentlens.sources import dumps as D

THRESHOLD = 0.5


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.parse_score_lines(Inputs(spark, tables_dir).table("score_dumps"))


def parse_score_dump(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Negative probability of every dump line; lines that do not parse are
    written to a quarantine table with their run, line number and text."""
    parsed = _parsed(spark, tables_dir)
    quarantine = os.path.join(out_dir or shared_dir(spark, "dump-quarantine"), "unparsed")
    (parsed.filter(F.col("negative_proba").isNull())
     .select("run_id", "line_no", "line").write.mode("overwrite").parquet(quarantine))
    return parsed.select("run_id", "video_id", "line_no", "negative_proba")


def _scores(spark: SparkSession, tables_dir: str, keep_nan: bool) -> DataFrame:
    p = F.col("negative_proba")
    parsed = _parsed(spark, tables_dir).filter(p.isNotNull())
    return parsed if keep_nan else parsed.filter(~F.isnan(p))


def negative_share_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: parsed scores, those strictly above 0.5, and their share (NaN
    counts in the denominator only)."""
    scores = _scores(spark, tables_dir, keep_nan=True)
    agg = scores.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count(F.when(is_negative(threshold=THRESHOLD), 1)).alias("n_negative"))
    return agg.select("video_id", F.col("n_scores").cast("long"),
                      F.col("n_negative").cast("long"),
                      (F.col("n_negative") / F.col("n_scores")).alias("negative_share"))


def negative_share_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video negative share from the dumps with its 95% Wilson interval."""
    share = negative_share_from_dumps(spark, tables_dir)
    lower, upper = wilson_interval(F.col("n_negative"), F.col("n_scores"))
    return share.select("video_id", "n_scores", "negative_share",
                        lower.alias("lower"), upper.alias("upper"))


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per video, counts of dumped scores in ten equal-width bins (empty bins too)."""
    scores = _scores(spark, tables_dir, keep_nan=False)
    binned = scores.withColumn(
        "bin", F.least(F.floor(F.col("negative_proba") * bins), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("video_id", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (scores.select("video_id").distinct()
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    return (grid.join(counts, ["video_id", "bin"], "left")
            .select("video_id", F.col("bin").cast("int"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def run_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump run: lines, unparsed lines, NaN scores, mean and negative share."""
    parsed = _parsed(spark, tables_dir)
    p = F.col("negative_proba")
    agg = parsed.groupBy("run_id").agg(
        F.first("video_id").alias("video_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(p.isNull(), 1)).alias("n_unparsed"),
        F.count(F.when(F.isnan(p), 1)).alias("n_nan"),
        F.avg(F.when(~F.isnan(p), p)).alias("mean_score"),
        F.count(F.when(is_negative(threshold=THRESHOLD), 1)).alias("_neg"),
        F.count(p).alias("_parsed"))
    return agg.select("run_id", "video_id", F.col("n_lines").cast("long"),
                      F.col("n_unparsed").cast("long"), F.col("n_nan").cast("long"),
                      "mean_score",
                      F.try_divide(F.col("_neg").cast("double"), F.col("_parsed"))
                      .alias("negative_share"))


def threshold_sweep(spark: SparkSession, tables_dir: str, steps: int = 20) -> DataFrame:
    """Per video, negative share at thresholds 1/steps, 2/steps, ..., (steps-1)/steps.

    Each score is reduced to the number of thresholds it lies strictly above, so
    the per-video counts are aggregated map-side over at most ``steps`` values
    and the sweep itself touches only those small counts.
    """
    scores = _scores(spark, tables_dir, keep_nan=True)
    p = F.col("negative_proba")
    thresholds = F.array(*[F.lit(k / steps) for k in range(1, steps)])
    above = F.when(F.isnan(p), F.lit(0)).otherwise(F.size(F.filter(thresholds, lambda t: t < p)))
    per_level = (scores.withColumn("_j", above)
                 .groupBy("video_id", "_j").agg(F.count(F.lit(1)).alias("_c")))
    totals = per_level.groupBy("video_id").agg(F.sum("_c").alias("_n"))
    grid = totals.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))))
    hits = (grid.join(per_level, "video_id")
            .filter(F.col("_j") >= F.col("_k"))
            .groupBy("video_id", "_k").agg(F.sum("_c").alias("_above")))
    return (grid.join(hits, ["video_id", "_k"], "left")
            .select("video_id", (F.col("_k") / F.lit(steps)).cast("double").alias("threshold"),
                    (F.coalesce(F.col("_above"), F.lit(0)) / F.col("_n")).alias("negative_share")))


def score_distribution_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin numbers per video from the dumps: n, mean, bandwidth, 101-point density."""
    scores = _scores(spark, tables_dir, keep_nan=False).select("video_id", "negative_proba")
    return kernel_density(scores, "negative_proba", ["video_id"])


def collection_score_report(spark: SparkSession, tables_dir: str, thresholds: tuple[float, float] = (0.5, 0.44),
                            bandwidth: float | None = None) -> DataFrame:
    """Final numbers over all dumped scores: how many, the shares above both thresholds,
    and the violin's mean, bandwidth and density.  NaN counts as a score that isn't negative."""
    scores = materialize(_scores(spark, tables_dir, keep_nan=True).select("negative_proba"), "scores")
    above = lambda t: F.count(F.when((F.col("negative_proba") > t) & ~F.isnan("negative_proba"), 1)) / F.count("*")
    n, *shares = scores.agg(F.count("*"), *map(above, thresholds)).first()
    return kernel_density(scores, "negative_proba", bandwidth=bandwidth).select(
        "point", F.lit(n).cast("long").alias("n_scores"), F.lit(shares[0]).cast("double").alias("share_050"),
        F.lit(shares[1]).cast("double").alias("share_044"), "mean", "bandwidth", "x", "density")


def approx_score_quantiles(spark: SparkSession, tables_dir: str,
                           qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                           accuracy: int = 10_000) -> DataFrame:
    """Per video quantiles of the dumped scores within rank error 1/``accuracy``.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hot video never buffers its scores in one task.
    """
    scores = _scores(spark, tables_dir, keep_nan=False)
    q_arr = F.array(*[F.lit(q) for q in qs])
    agg = scores.groupBy("video_id").agg(
        F.percentile_approx("negative_proba", q_arr, accuracy).alias("_v"))
    return agg.select("video_id", F.inline(F.arrays_zip(q_arr.alias("q"), F.col("_v").alias("value"))))


def exact_score_quantiles(spark: SparkSession, tables_dir: str,
                          qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact per-video quantiles of the dumped scores (linear interpolation)."""
    scores = _scores(spark, tables_dir, keep_nan=False)
    return exact_quantiles(scores, "negative_proba", qs, ["video_id"])


def read_score_list(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Write each run's parsed scores as a plain list, one per line, and read
    every list back as a column of doubles."""
    path = os.path.join(out_dir or shared_dir(spark, "score-lists"), "lists")
    scores = _scores(spark, tables_dir, keep_nan=True)
    D.write_score_list(scores, path, partition_by="run_id")
    return D.read_score_list(spark, path)


# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.

_PARSED_CTE = r"""
parsed AS (
  SELECT run_id, video_id, line_no,
         CASE WHEN regexp_matches(line, 'DenseVector\(\[[^\]]*\]\)')
                   AND len(string_split(regexp_extract(line, 'DenseVector\(\[([^\]]*)\]\)', 1), ',')) >= 2
                   AND regexp_full_match(trim(string_split(regexp_extract(
                         line, 'DenseVector\(\[([^\]]*)\]\)', 1), ',')[2]),
                         '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?|(?i:nan)')
              THEN CAST(trim(string_split(regexp_extract(
                         line, 'DenseVector\(\[([^\]]*)\]\)', 1), ',')[2]) AS DOUBLE)
         END AS negative_proba
  FROM (SELECT DISTINCT * FROM score_dumps))
"""

PARSED_DUMP_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT run_id, video_id, line_no, negative_proba FROM parsed
"""

DUMP_NEGATIVE_SHARE_SQL = f"""
WITH {_PARSED_CTE}
SELECT video_id, CAST(count(*) AS BIGINT) AS n_scores,
       CAST(count(*) FILTER (WHERE negative_proba > 0.5 AND NOT isnan(negative_proba)) AS BIGINT)
         AS n_negative,
       count(*) FILTER (WHERE negative_proba > 0.5 AND NOT isnan(negative_proba)) / count(*)
         AS negative_share
FROM parsed WHERE negative_proba IS NOT NULL GROUP BY video_id
"""

DUMP_SHARE_INTERVAL_SQL = f"""
WITH {_PARSED_CTE},
s AS (SELECT video_id, count(*)::DOUBLE AS n,
             count(*) FILTER (WHERE negative_proba > 0.5 AND NOT isnan(negative_proba))::DOUBLE AS k
      FROM parsed WHERE negative_proba IS NOT NULL GROUP BY video_id),
w AS (SELECT *, k / n AS p, 1.959964 AS z FROM s)
SELECT video_id, CAST(n AS BIGINT) AS n_scores, p AS negative_share,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS lower,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS upper
FROM w
"""

DUMP_HISTOGRAM_SQL = f"""
WITH {_PARSED_CTE},
scores AS (SELECT video_id, negative_proba AS s FROM parsed
           WHERE negative_proba IS NOT NULL AND NOT isnan(negative_proba)),
bins AS (SELECT DISTINCT video_id, unnest(range(10)) AS bin FROM scores)
SELECT b.video_id, CAST(b.bin AS INTEGER) AS bin,
       CAST(count(s.s) AS BIGINT) AS n
FROM bins b LEFT JOIN scores s
  ON s.video_id = b.video_id AND least(floor(s.s * 10), 9) = b.bin
GROUP BY b.video_id, b.bin
"""

RUN_SUMMARY_SQL = f"""
WITH {_PARSED_CTE}
SELECT run_id, any_value(video_id) AS video_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE negative_proba IS NULL) AS BIGINT) AS n_unparsed,
       CAST(count(*) FILTER (WHERE isnan(negative_proba)) AS BIGINT) AS n_nan,
       avg(negative_proba) FILTER (WHERE NOT isnan(negative_proba)) AS mean_score,
       CASE WHEN count(negative_proba) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE negative_proba > 0.5 AND NOT isnan(negative_proba))
           / count(negative_proba) END AS negative_share
FROM parsed GROUP BY run_id
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_PARSED_CTE},
scores AS (SELECT video_id, negative_proba AS s FROM parsed WHERE negative_proba IS NOT NULL),
grid AS (SELECT DISTINCT video_id, unnest(range(1, 20)) / 20 AS threshold FROM scores)
SELECT g.video_id, g.threshold,
       count(*) FILTER (WHERE s.s > g.threshold AND NOT isnan(s.s)) / count(*) AS negative_share
FROM grid g JOIN scores s ON s.video_id = g.video_id
GROUP BY g.video_id, g.threshold
"""

DUMP_SCORE_DENSITY_SQL = f"""
WITH {_PARSED_CTE},
scores AS (SELECT video_id, negative_proba AS s FROM parsed
           WHERE negative_proba IS NOT NULL AND NOT isnan(negative_proba)),
stats AS (
  SELECT video_id, count(*) AS n, avg(s) AS mean, stddev_samp(s) AS sd, min(s) AS lo,
         max(s) AS hi, quantile_cont(s, 0.75) - quantile_cont(s, 0.25) AS iqr
  FROM scores GROUP BY video_id),
bw AS (
  SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN NULL
                 ELSE 1.06 * (CASE WHEN iqr > 0 THEN least(sd, iqr / 1.34) ELSE sd END)
                      * pow(n, -0.2) END AS bandwidth
  FROM stats),
grid AS (SELECT *, unnest(range(101)) AS point FROM bw)
SELECT g.video_id, CAST(g.point AS INTEGER) AS point, CAST(g.n AS BIGINT) AS n, g.mean,
       g.bandwidth, g.lo + g.point * (g.hi - g.lo) / 100 AS x,
       sum(exp(-pow(((g.lo + g.point * (g.hi - g.lo) / 100) - s.s) / g.bandwidth, 2) / 2)
           / (g.n * g.bandwidth * sqrt(2 * pi()))) AS density
FROM grid g JOIN scores s ON s.video_id = g.video_id
GROUP BY g.video_id, g.point, g.n, g.mean, g.bandwidth, g.lo, g.hi
"""

DUMP_SCORE_QUANTILES_SQL = f"""
WITH {_PARSED_CTE},
scores AS (SELECT video_id, negative_proba AS s FROM parsed
           WHERE negative_proba IS NOT NULL AND NOT isnan(negative_proba)),
per_video AS (SELECT video_id, quantile_cont(s, [0.1, 0.25, 0.5, 0.75, 0.9]) AS v
              FROM scores GROUP BY video_id)
SELECT video_id, unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS q, unnest(v) AS value
FROM per_video
"""

SCORE_LIST_VALUES_SQL = f"""
WITH {_PARSED_CTE}
SELECT negative_proba FROM parsed WHERE negative_proba IS NOT NULL
"""
