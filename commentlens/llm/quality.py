"""Quality rules on the form of a text, all in Spark's own expressions.

Base rules look at length and repetition.  Texts that pass are compared with others of
their language: the Jensen-Shannon distance of the text's character classes, and of its
share of the language's most common words, to the average of all texts of that language.
Short texts have too few characters or words for a distance and skip that comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.session import materialize
from commentlens.sources.tables import read_table

COMMON_WORDS = 12
MIN_CHARS = 300
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for null.

    One plain space as the separator spares the regular expression, by far the
    dearest part of splitting."""
    for other in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.coalesce(F.filter(F.split(text, " "), lambda w: w != ""), F.array().cast("array<string>"))


def class_counts(text: str, word_chars: str) -> Column:
    """Characters by class: lower-case letters and those without case, upper case,
    digits, white space, common punctuation, others."""
    rest = F.regexp_replace(text, "[a-z\\x20\\x09-\\x0D]+", "")
    def classes(rest: Column) -> Column:
        count = lambda pattern: F.regexp_count(rest, F.lit(pattern))
        parts = F.array(count("[\\p{Ll}\\p{Lo}]"), count("\\p{Lu}"), count("\\p{Nd}"), count("[.,;:!?'\"()-]"))
        return F.transform(F.array(parts), lambda p: F.array(
            F.col(word_chars) - F.length(rest) + p[0], p[1], p[2], F.length(text) - F.col(word_chars), p[3],
            F.length(rest) - p[0] - p[1] - p[2] - p[3]))[0]
    return F.transform(F.array(rest), classes)[0]


def repeated_words(words: str) -> Column:
    """Words of an array column that lie in runs of five that occur twice or more."""
    def joined(a: Column, b: Column, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, shift + 1, F.greatest(F.size(b), F.lit(0))), lambda x, y: F.xxhash64(x, y))

    # Binding an expression to a lambda variable has it computed once.
    let = lambda value, body: F.transform(F.array(value), body)[0]
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def covered(fours: Column, h: Column) -> Column:
        fives = F.slice(joined(fours, h, 4), 1, F.size(h) - 4)
        def twice(s: Column) -> Column:
            same = lambda i, x: F.coalesce(F.get(s, i)["k"] == x["k"], F.lit(False))
            at = F.filter(s, lambda x, i: same(i + 1, x) | same(i - 1, x))
            start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(F.sort_array(F.transform(at, lambda x: x["i"])), start, lambda a, i: F.struct(
                (i + 5).alias("end"), (a["n"] + i + 5 - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])
        return let(F.sort_array(F.transform(fives, lambda k, i: F.struct(k.alias("k"), i.alias("i")))), twice)

    # Without a repeated run of four there is none of five, which settles most texts.
    def count(h: Column) -> Column:
        return let(let(joined(h, h, 1), lambda twos: joined(twos, twos, 2)), lambda fours: F.when(
            F.size(F.array_distinct(F.slice(fours, 1, F.size(h) - 3))) < F.size(h) - 3, covered(fours, h)).otherwise(0))
    return F.when(F.size(words) > 5, let(hashes, count)).otherwise(0).cast("long")


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``of`` (a language) and ``common``, its most frequent words."""
    words = docs.select(F.col(lang).alias("of"), F.explode(words_of(F.col(text))).alias("w"))
    counts = words.groupBy("of", "w").count()
    place = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("count"), "w"))
    top = counts.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS)
    return top.groupBy("of").agg(F.sort_array(F.collect_list("w")).alias("common"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts or weights."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    def between(p: Column, q: Column) -> Column:
        part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
        return F.sqrt(F.greatest(total(terms), F.lit(0.0)))
    share = lambda a: F.transform(F.array(total(a)), lambda t: F.transform(a, lambda x: x / F.nullif(t, F.lit(0.0))))[0]
    return between(share(p), share(q))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The other columns of ``docs`` with the counts and verdicts of all rules.

    Null and empty texts have no words and fail.  Texts without a language are compared
    with each other.  New columns take the place of columns of the same name."""
    top = materialize(common_words(docs, text, lang), "common-words")
    own = [c for c in docs.columns if c != text]
    words = F.col("_words")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("_row"), F.col(f"`{lang}`").alias("_lang"),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"), words_of(F.col(text)).alias("_words"))
    rows = rows.join(top, F.col("_lang").eqNullSafe(F.col("of")), "left")
    only = F.filter(words, lambda w: F.array_contains("common", w))
    held = F.transform(F.array(only), lambda o: F.transform("common", lambda c: F.size(o) - F.size(F.array_remove(o, c))))[0]
    chars = F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w))
    lines_of = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    stats = materialize(rows.withColumn("word_chars", chars).select(
        "_row", "_lang", F.size(words).cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines_of.cast("long").alias("n_dup_lines"), repeated_words("_words").alias("n_repeat_words"),
        class_counts("_text", "word_chars").cast("array<double>").alias("classes"), held.cast("array<double>").alias("held")),
        "text-stats")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rest = F.greatest(F.col("n_words") - F.aggregate("held", F.lit(0.0), lambda s, x: s + x), F.lit(0.0))
    stats = stats.withColumns({"base_failed": failed, "held": F.concat("held", F.array(rest))})

    # Each text that passes the base rules has one vote in its language's averages.
    voters = stats.filter(~F.col("base_failed") & (F.col("n_words") >= MIN_WORDS))
    mean = lambda c, n, by: F.array(*(F.avg(F.get(c, F.lit(i)) / by) for i in range(n)))
    chars = F.aggregate("classes", F.lit(0.0), lambda s, x: s + x)
    usual = voters.groupBy(F.col("_lang").alias("of")).agg(
        mean("classes", 6, chars).alias("usual_classes"),
        mean("held", COMMON_WORDS + 1, F.col("n_words")).alias("usual_words"))
    known = F.filter("usual_words", lambda x: x.isNotNull())
    stats = stats.join(materialize(usual, "language-references"), F.col("_lang").eqNullSafe(F.col("of")), "left")
    stats = stats.withColumns({
        "class_distance": F.when(chars >= MIN_CHARS, distance(F.col("classes"), F.col("usual_classes"))),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS, distance(F.col("held"), known))})
    diverges = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) \
        | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance",
           "word_distance"]
    return stats.withColumn("kept", ~F.col("base_failed") & ~diverges).select(
        *(F.col(f"_row.`{c}`") for c in own if c not in [*new, "kept"]), *new, "kept")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")).drop("lang")
