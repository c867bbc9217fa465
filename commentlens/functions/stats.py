"""Grouped statistics that stay distributed when one group is very large.

Order statistics (exact quantiles, the exact ROC area) need running counts over
sorted values.  Sorting a whole group in one window partition would put a hot
group (say, one video with a third of all comments) into a single task.  Here
values are first collapsed to distinct values with counts, then cut into bins:
ranges of (group, value) that hold about as many distinct values each, however
close together the values lie.  Running counts over the bins of a group touch few
rows, and the exact work inside a bin is done per (group, bin) window partition,
so a hot group is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import materialize

Z_95 = 1.959964

# Width of a grid cell.  Quartiles are off by less than this, which is 0.2% of the quartile
# distance where the bandwidth is 0.001.
CELL_WIDTH = 2.0 ** -20
CELLS_PER_BANDWIDTH = 32


def _keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def with_value_bins(counts: DataFrame, by: Sequence[str], value: str, bins: int | None = None) -> DataFrame:
    """Add ``_bin``, which rises with ``value`` within a group, and write the rows in that order.

    A bin is a partition of the range shuffle: as many as the session's shuffle partitions
    unless ``bins`` is given.  Storing the rows fixes the bins for all later reads.
    """
    ranges = counts.repartitionByRange(*([] if bins is None else [bins]), *by, value)
    return materialize(ranges.withColumn("_bin", F.spark_partition_id()), "value-bins")


def _group_window(by: list[str]) -> Window:
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def exact_auc(df: DataFrame, score: str, positive: Column | str,
              by: Sequence[str] | str | None = None, bins: int | None = None,
              weight: str | None = None) -> DataFrame:
    """Exact area under the ROC curve of ``score`` as a detector of ``positive``.

    Tied scores count half (the rank-sum statistic with average ranks).  Rows
    with a null score are left out.  ``weight`` (an integer column) makes each
    row count as that many rows, so copies need not be expanded.  Returns
    ``by..., n, n_positive, auc`` with ``auc`` null when either class is missing.
    """
    keys = _keys(by)
    pos = F.col(positive) if isinstance(positive, str) else positive
    w = F.col(weight).cast("long") if weight else F.lit(1)
    pos_w = F.when(pos, w).otherwise(0)
    counts = (df.filter(F.col(score).isNotNull()).groupBy(*keys, score)
              .agg(F.sum(pos_w).alias("_p"), F.sum(w - pos_w).alias("_q")))
    binned = with_value_bins(counts, keys, score, bins)
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_q").alias("_qbin"))
    before_bins = (_group_window(keys).orderBy("_bin")
                   .rowsBetween(Window.unboundedPreceding, -1))
    per_bin = per_bin.withColumn(
        "_q_prev_bins", F.coalesce(F.sum("_qbin").over(before_bins), F.lit(0)))
    within = (Window.partitionBy(*keys, "_bin").orderBy(score)
              .rowsBetween(Window.unboundedPreceding, -1))
    contrib = (binned.join(per_bin.drop("_qbin"), [*keys, "_bin"])
               .withColumn("_q_prev", F.coalesce(F.sum("_q").over(within), F.lit(0)))
               .withColumn("_c", F.col("_p") * (F.col("_q_prev_bins") + F.col("_q_prev")
                                                + F.col("_q") * 0.5)))
    agg = contrib.groupBy(*keys).agg(
        F.sum("_c").alias("_c"), F.sum("_p").alias("n_positive"), F.sum("_q").alias("_neg"))
    return agg.select(
        *keys,
        (F.col("n_positive") + F.col("_neg")).cast("long").alias("n"),
        F.col("n_positive").cast("long").alias("n_positive"),
        F.try_divide(F.col("_c"), F.col("n_positive") * F.col("_neg")).cast("double").alias("auc"))


def class_shares(df: DataFrame, score: str, positive: Column, by: Sequence[str] | str | None = None,
                 bins: int | None = None) -> DataFrame:
    """For every distinct non-null ``score`` of a group: ``share_below`` of the rows that aren't
    ``positive`` and score lower, and ``share_above`` of the positive rows that score higher.

    Ties count half.  The mean of ``share_below`` over the positive rows is the ROC area.
    A share is null without rows of that class.
    """
    keys = _keys(by)
    counts = df.filter(F.col(score).isNotNull()).groupBy(*keys, score).agg(
        F.count_if(positive).alias("_p"), F.count_if(~positive).alias("_q"))
    binned = with_value_bins(counts, keys, score, bins)
    earlier = _group_window(keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_p").alias("p"), F.sum("_q").alias("q"))
    per_bin = per_bin.select(*keys, "_bin", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in "pq"),
                             *(F.sum(c).over(_group_window(keys)).alias(f"_{c}_all") for c in "pq"))
    within = Window.partitionBy(*keys, "_bin").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    lower = {c: F.col(f"_{c}_before") + F.coalesce(F.sum(f"_{c}").over(within), F.lit(0)) + F.col(f"_{c}") / 2 for c in "pq"}
    return binned.join(per_bin, [*keys, "_bin"]).select(
        *keys, score, F.try_divide(lower["q"], F.col("_q_all")).alias("share_below"),
        (1 - F.try_divide(lower["p"], F.col("_p_all"))).alias("share_above"))


def compare_auc(df: DataFrame, score: str, other: str, positive: Column, by: Sequence[str]) -> DataFrame:
    """ROC areas of two scores of the same rows, and their difference with a 95% interval (DeLong).

    Rows are paired: what counts is how much each row's share of rightly ordered pairs differs
    between the scores.  Returns by..., n_positive, n_negative, auc, auc_other, difference (other
    minus score), lower and upper; what one class alone can't give is null.
    """
    keys = _keys(by)
    rows = materialize(df.filter(F.col(score).isNotNull() & F.col(other).isNotNull()).select(
        *keys, score, other, positive.alias("_positive")), "scored-rows")
    for name, out in ((score, "_a"), (other, "_b")):
        shares = class_shares(rows, name, F.col("_positive"), keys)
        rows = rows.join(shares, [*keys, name]).withColumn(
            out, F.when(F.col("_positive"), F.col("share_below")).otherwise(F.col("share_above"))).drop("share_below", "share_above")
    of = lambda is_positive, c: F.when(F.col("_positive") == is_positive, c)
    gap = F.col("_b") - F.col("_a")
    found = rows.groupBy(*keys).agg(
        F.count_if("_positive").alias("n_positive"), F.count_if(~F.col("_positive")).alias("n_negative"),
        F.avg(of(True, F.col("_a"))).alias("auc"), F.avg(of(True, F.col("_b"))).alias("auc_other"),
        F.var_samp(of(True, gap)).alias("_v1"), F.var_samp(of(False, gap)).alias("_v0"))
    half = Z_95 * F.sqrt(F.try_divide(F.col("_v1"), F.col("n_positive")) + F.try_divide(F.col("_v0"), F.col("n_negative")))
    difference = F.col("auc_other") - F.col("auc")
    return found.select(*keys, "n_positive", "n_negative", "auc", "auc_other", difference.alias("difference"),
                        (difference - half).alias("lower"), (difference + half).alias("upper"))


def value_counts(df: DataFrame, value: str, by: Sequence[str] | str | None = None,
                 bins: int | None = None) -> DataFrame:
    """Distinct non-null, non-NaN values per group with their multiplicity ``_cnt`` and
    ``_bin``, computed once and stored: the order statistics below read it from
    several branches."""
    v = F.col(value)
    counts = (df.filter(v.isNotNull() & ~F.isnan(v))
              .groupBy(*_keys(by), value).agg(F.count(F.lit(1)).alias("_cnt")))
    return with_value_bins(counts, _keys(by), value, bins)


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float],
                    by: Sequence[str] | str | None = None,
                    bins: int | None = None, counted: bool = False) -> DataFrame:
    """Exact quantiles: position ``(n - 1) * q`` with linear interpolation.

    Null and NaN values are left out.  Returns ``by..., q, value`` for every
    group with at least one value.  With ``counted``, ``df`` is the result of
    ``value_counts``.
    """
    keys = _keys(by)
    binned = df if counted else value_counts(df, value, keys, bins)
    per_bin = binned.groupBy(*keys, "_bin").agg(F.sum("_cnt").alias("_bin_cnt"))
    upto = _group_window(keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    per_bin = (per_bin.withColumn("_bin_end", F.sum("_bin_cnt").over(upto))
               .withColumn("_bin_start", F.col("_bin_end") - F.col("_bin_cnt"))
               .withColumn("_n", F.max("_bin_end").over(_group_window(keys))))
    # Each quantile needs the values at the two 0-based ranks around its position.
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    targets = (per_bin.select(*keys, "_n").distinct()
               .withColumn("q", F.explode(q_arr))
               .withColumn("_pos", (F.col("_n") - 1) * F.col("q"))
               .withColumn("_rank", F.explode(F.array_distinct(F.array(
                   F.floor("_pos"), F.ceil("_pos"))).cast("array<long>"))))
    hit_bins = targets.join(per_bin.drop("_n"), keys).filter(
        (F.col("_rank") >= F.col("_bin_start")) & (F.col("_rank") < F.col("_bin_end")))
    wanted = hit_bins.select(*keys, "_bin").distinct()
    within = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = (binned.join(wanted, [*keys, "_bin"], "left_semi")
              .withColumn("_v_end", F.sum("_cnt").over(within))
              .withColumn("_v_start", F.col("_v_end") - F.col("_cnt")))
    at_rank = (hit_bins.join(ranked, [*keys, "_bin"])
               .filter((F.col("_rank") - F.col("_bin_start") >= F.col("_v_start"))
                       & (F.col("_rank") - F.col("_bin_start") < F.col("_v_end")))
               .select(*keys, "q", "_pos", "_rank", F.col(value).alias("_v")))
    interp = at_rank.groupBy(*keys, "q", "_pos").agg(
        F.min_by("_v", "_rank").alias("_lo_v"), F.max_by("_v", "_rank").alias("_hi_v"))
    frac = F.col("_pos") - F.floor("_pos")
    return interp.select(
        *keys, "q",
        (F.col("_lo_v") + frac * (F.col("_hi_v") - F.col("_lo_v"))).alias("value"))


def silverman_bandwidth(n: Column, sd: Column, iqr: Column) -> Column:
    """1.06 * min(sd, IQR / 1.34) * n^(-1/5); sd alone when IQR is 0; null when
    sd is 0 or null."""
    spread = F.when(iqr > 0, F.least(sd, iqr / 1.34)).otherwise(sd)
    h = F.lit(1.06) * spread * F.pow(n.cast("double"), F.lit(-0.2))
    return F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise(h)


def kernel_density(df: DataFrame, value: str, by: Sequence[str] | str | None = None,
                   points: int = 101, bins: int | None = None,
                   bandwidth: float | None = None) -> DataFrame:
    """Numbers behind a violin plot, per group or over all rows: n, mean, bandwidth and a Gaussian
    kernel density at ``points`` evenly spaced x from the minimum to the maximum.

    A given ``bandwidth`` replaces the one computed from the spread.  Without any
    spread (a single value, or equal ones) bandwidth and density are null.

    Null and NaN values are left out.  The input is collapsed once to distinct
    values with counts; the moments, quartiles and the density are all computed
    from that small table.
    """
    keys = _keys(by)
    if not keys:
        return kernel_density(df.select(F.lit(0).alias("_all"), value), value, "_all", points, bins,
                              bandwidth).drop("_all")
    counts = value_counts(df, value, keys, bins).withColumns({"_low": F.col(value), "_high": F.col(value)})
    return _density_of_counts(counts, value, keys, points, bandwidth)


def grid_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Non-null, non-NaN values per group and grid cell: their number, sum and ends.

    Counts of separate rows can be kept apart and put together with a union; what
    ``grid_density`` makes of them is the same however the rows were divided.
    """
    v = F.col(value)
    return df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*by, F.floor(v / CELL_WIDTH).alias("cell")).agg(
        F.count("*").alias("n"), F.sum(v).alias("total"), F.min(v).alias("low"), F.max(v).alias("high"))


def grid_density(cells: DataFrame, by: Sequence[str], points: int = 101) -> DataFrame:
    """What ``kernel_density`` returns, from ``grid_counts`` instead of the values.

    n, mean and x are exact.  Wherever the exact bandwidth is 0.001 or more, the returned one
    is within 1% of it, and the density within 1% of the group's greatest.  Before the
    density is summed, cells much narrower than the bandwidth are merged, so that its cost
    depends on the range of the values and not on how many differ.
    """
    keys = list(by)
    merged = cells.groupBy(*keys, "cell").agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.sum("n").alias("_cnt"),
        F.min("low").alias("_low"), F.max("high").alias("_high")).drop("cell")
    return _density_of_counts(with_value_bins(merged, keys, "value"), "value", keys, points,
                              cells_per_bandwidth=CELLS_PER_BANDWIDTH)


def _density_of_counts(counts: DataFrame, value: str, keys: list[str], points: int,
                       bandwidth: float | None = None, cells_per_bandwidth: int | None = None) -> DataFrame:
    """Density of binned values that stand for ``_cnt`` rows each, which lie from ``_low`` to ``_high``."""
    cnt, v = F.col("_cnt"), F.col(value)
    moments = counts.groupBy(*keys).agg(
        F.sum(cnt).alias("n"), (F.sum(cnt * v) / F.sum(cnt)).alias("mean"),
        F.min("_low").alias("_min"), F.max("_high").alias("_max"))
    spread = (counts.join(moments.select(*keys, "n", "mean"), keys)
              .groupBy(*keys).agg(F.sqrt(F.try_divide(
                  F.sum(cnt * F.pow(v - F.col("mean"), 2)), F.first("n") - 1)).alias("_sd")))
    quart = (exact_quantiles(counts, value, [0.25, 0.75], keys, counted=True)
             .groupBy(*keys).agg(
                 (F.max_by("value", "q") - F.min_by("value", "q")).alias("_iqr")))
    stats = moments.join(spread, keys).join(quart, keys)
    # The mean of equal values is rounded, which would leave a tiny spread.
    sd = F.when((F.col("n") > 1) & (F.col("_min") == F.col("_max")), F.lit(0.0)).otherwise(F.col("_sd"))
    computed = silverman_bandwidth(F.col("n"), sd, F.col("_iqr"))
    stats = stats.withColumn("bandwidth", computed if bandwidth is None else F.when(sd > 0, F.lit(bandwidth)))
    h = F.col("bandwidth")
    step = (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    carried = ["n", "mean", "bandwidth", "_min", "_max"]
    placed = counts.join(stats.select(*keys, *carried), keys)
    if cells_per_bandwidth:
        placed = placed.groupBy(*keys, *carried, F.floor(v * cells_per_bandwidth / h).alias("_near")).agg(
            (F.sum(cnt * v) / F.sum(cnt)).alias(value), F.sum(cnt).alias("_cnt"))
    # One row per value goes into the sums of all points at once, so that the points are
    # spread over rows only after the values of a group have been added up.  The group's
    # stats are constant within it and ride along as grouping columns.
    scaled = placed.select(*keys, *carried, "_cnt", ((F.col("_min") - v) / h).alias("_at"), (step / h).alias("_step"))
    sums = scaled.groupBy(*keys, *carried).agg(F.array(*[
        F.sum(cnt * F.exp(F.pow(F.col("_at") + i * F.col("_step"), 2) / -2)) for i in range(points)]).alias("_sums"))
    dens = sums.select("*", F.posexplode("_sums").alias("point", "_sum"))
    return dens.select(*keys, "point", F.col("n").cast("long").alias("n"), "mean", "bandwidth",
                       (F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / F.lit(points - 1)).alias("x"),
                       (F.col("_sum") / (F.col("n") * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def wilson_interval(k: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper ends of the Wilson score interval of k successes in n."""
    n = n.cast("double")
    p = k / n
    denom = F.lit(1.0) + F.lit(z * z) / n
    centre = (p + F.lit(z * z) / (2 * n)) / denom
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z * z) / (4 * n * n)) / denom
    return centre - half, centre + half
