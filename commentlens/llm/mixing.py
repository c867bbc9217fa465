"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words.  Whole copies of the source (epochs) are taken while
they fit; the rest is a weighted random sample by Efraimidis and Spirakis: every document
draws an exponential key divided by its quality weight, and documents are taken in key
order until the budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.session import materialize
from commentlens.sources.tables import read_table

# Ranges of keys for each power of e, so that weights of any size spread over many ranges.
KEY_BINS = 1024
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column | str) -> Column:
    """1 for a text without letters up to 2 for one of letters alone."""
    text = F.col(text) if isinstance(text, str) else text
    other = F.length(F.regexp_replace(text, "\\p{L}+", ""))
    return F.coalesce(F.lit(2.0) - other / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of (source, source_size) each.

    Sources in code-point order, null last, take the weights in turn and share the sum of
    all sizes by them.  No target exceeds ``max_epochs`` times its source; the excess is
    shared among the others by weight, until none is above.  The level of that sharing
    follows from running sums over the sources by their capacity for each unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("room", F.col("source_size") * float(max_epochs))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))
    rows = rows.withColumn("level", F.coalesce(F.max(fits).over(everything), F.lit(0.0)))
    return rows.select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", doc_id: str = "doc_id",
                quality: str = "quality", weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (words its source is to give) and ``taken``
    (words the mix takes of the document, repeats counted).

    ``quality`` holds weights of any scale; null counts as 1, and documents of weight 0 or less
    come after all others.  A document without words is
    never taken.  Documents of a null source form one source.  Repeated rows are separate
    documents, and equal keys are ordered by the whole row, so that reruns agree.  The
    input is written once; all later steps move sums by source and key range only, so a
    source that holds most of the corpus is never sorted in one task.
    """
    own = docs.columns
    drawn = F.pmod(F.xxhash64(F.col(f"`{doc_id}`").cast("string"), F.lit(seed)), F.lit(1 << 52))
    weight = F.greatest(F.coalesce(F.col(f"`{quality}`"), F.lit(1.0)), F.lit(1e-200))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("doc"), F.col(f"`{source}`").alias("source"),
                       F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("size"),
                       (-F.log((drawn + 0.5) / float(1 << 52)) / weight).alias("key"),
                       F.xxhash64(*(F.col(f"`{c}`") for c in own)).alias("tie"),
                       F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("bin", F.floor(F.log("key") * KEY_BINS))
    rows = materialize(rows, "mix")
    place = F.struct("key", "tie", "row")

    bins = materialize(rows.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.least(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-9), F.lit(max_epochs))
    targets = targets.withColumn("epochs", F.coalesce(epochs, F.lit(0)).cast("long"))
    targets = materialize(targets.withColumn("rest", F.greatest(
        F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))).withColumnRenamed("source", "of"), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("of"))

    # The range of keys in which the budget ends, and what the ranges before it hold.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    cut = (bins.withColumn("through", running).join(targets, same).filter("through > rest")
           .groupBy("of").agg(F.min(F.struct("bin", (F.col("through") - F.col("size")).alias("before"))).alias("cut")))
    cut = targets.join(cut.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    inside = rows.join(cut, same).filter("bin = cut.bin")
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("key", "tie", "row"))
    last = (inside.withColumn("reached", F.col("cut.before") + reached).filter("reached <= rest")
            .groupBy("source").agg(F.max(place).alias("last"), F.max("reached").alias("reached"))
            .withColumnRenamed("source", "last_of"))
    cut = materialize(cut.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of")
                      .withColumn("gap", F.col("rest") - F.coalesce("reached", "cut.before")), "mix-cuts")
    sampled = F.coalesce(F.col("bin") < F.col("cut.bin"), F.lit(True)) | (
        (F.col("bin") == F.col("cut.bin")) & F.coalesce(place <= F.col("last"), F.lit(False)))

    # One more document of each source may close the gap that whole documents leave.
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (rows.join(cut, same).filter(~sampled & (F.col("size") > 0) & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), "key", "tie", "row")).alias("x"))
               .select(F.col("source").alias("more_of"), F.col("x.row").alias("more")))
    cut = cut.join(closing, F.col("of").eqNullSafe(F.col("more_of")), "left")
    chosen = (F.col("rest") > 0) & (sampled | F.coalesce(F.col("row") == F.col("more"), F.lit(False)))
    new = {"source_size": F.col("source_size"), "target": F.col("target"),
           "taken": F.col("size") * (F.col("epochs") + F.when(chosen, 1).otherwise(0))}
    return rows.join(cut, same).select(
        *(F.col(f"doc.`{c}`") for c in own if c.lower() not in new), *(c.alias(n) for n, c in new.items()))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size"), quality_weight("text").alias("quality"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
