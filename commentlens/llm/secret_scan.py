"""Finding credentials in texts, with a random forest that removes false positives.

Candidates are long unbroken strings with digits, and whatever is assigned to a name such
as ``api_key`` or ``password``, of any length.  A random forest learns from labelled findings,
by length, character transitions, dictionary coverage, path and neighbouring words, and
judges all candidates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.secret_examples import labelled_examples
from commentlens.session import materialize
from commentlens.sources.tables import read_table

# A candidate: 16 or more characters of keys, addresses and numbers, one a digit.
CANDIDATE = "[A-Za-z0-9_+/@.-]{16,}={0,2}"
CREDENTIAL_NAMES = "(?i)(?:token|secret|passw|pwd|api.?key|access.?key|auth(?!or(?!i))|bearer|credential|private)"
# Between a name and its value: closing quotes, a sign or the end of a tag, and a scheme such as Bearer.
SIGN = "[\"'\\]]{0,2}(?:\\s*(?:=>|:?={1,3}|:)\\s*|>)(?:(?:bearer|basic)\\s+)?[\"']?"
# A value assigned to a credential name: all up to the name's sign and quote, then the value.  Without
# quotes it ends at white space, a closing tag or the next assignment, less the punctuation there.
ASSIGNED = (f"({CREDENTIAL_NAMES}[\\w.-]*+{SIGN})"
            "((?<=\")(?:[^\"\\\\\n]|\\\\.)++(?=\")|(?<=')(?:[^'\\\\\n]|\\\\.)++(?=')"
            "|(?:(?![\"')\\]},;.]{0,3}(?:\\s|$)|[,;&]\\s*[\\w.-]{1,40}[=:]|</)\\S)++)")
PASSWORD_NAMES = f"(?i)(?:passw(?:or)?d|pwd)[0-9]*{SIGN}$"
# What stands for a value: a type, nothing, a blank to fill in, a variable.
PLACEHOLDER = "(?i)^(?:none|null|nil|true|false|undefined|str|string|bytes|[*x._-]+|<.*|[$%]?\\{.*|\\[secret\\])$"
NEUTRAL_NAMES = "(?i)(?<![a-z])(?:commit|sha(?![a-z])|md5|hash|checksum|digest|uuid|order|invoice|isbn|version|build)"
FEATURES = ["n_chars", "transitions", "case_changes", "distinct_share", "digit_share", "symbol_share", "dictionary_share",
            "path_marks", "test_path", "credential_near", "neutral_near", "assigned", "password_name", "quoted", "placeholder"]


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for every candidate: the key columns of ``docs``, ``value``, the words
    ``before`` and ``after`` it, and for one known by its assignment alone the ``name`` that it
    is assigned to, with sign and quote.  Texts that are null or have none give no row."""
    return find_unbroken(docs, text).unionByName(find_assigned(docs, text))


def find_assigned(docs: DataFrame, text: str) -> DataFrame:
    """The candidates that are assigned to a credential name and aren't long unbroken strings."""
    keys, whole = [F.col(f"`{c}`") for c in docs.columns if c != text], F.col(f"`{text}`")
    part = lambda i: F.regexp_extract_all(whole, F.lit(ASSIGNED), F.lit(i))
    rows = docs.filter(whole.rlike(ASSIGNED)).select(
        *keys, part(1).alias("names"), part(2).alias("values"),
        F.transform(F.split(whole, ASSIGNED), lambda t: F.split(t, "[\\x20\\x09-\\x0D]+")).alias("between"))
    last = lambda words: F.array_join(F.slice(words, F.greatest(F.size(words) - 3, F.lit(1)), 4), " ")
    found = rows.select(*keys, F.explode(F.transform("values", lambda value, i: F.struct(
        value.alias("value"), F.concat(last(F.get("between", i)), F.get("names", i)).alias("before"),
        F.array_join(F.slice(F.get("between", i + 1), 1, 3), " ").alias("after"), F.get("names", i).alias("name")))).alias("found"))
    unbroken = F.col("found.value").rlike(f"^{CANDIDATE}$") & F.col("found.value").rlike("[0-9]")
    return found.filter(~unbroken).select(*keys, "found.*")


def find_unbroken(docs: DataFrame, text: str) -> DataFrame:
    """The candidates that are long unbroken strings with digits."""
    words = F.split(F.col(f"`{text}`"), "[\\x20\\x09-\\x0D]+")
    likely = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: (F.length(F.get("words", i - 1)) >= 16)
                      & F.get("words", i - 1).rlike("[0-9]"))
    keys = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.filter(F.col(f"`{text}`").rlike("[0-9]")).select(*keys, words.alias("words"))
    rows = rows.select("*", F.explode(likely).alias("at"))
    near = rows.select(*keys, F.get("words", F.col("at") - 1).alias("word"),
                       F.array_join(F.slice("words", F.greatest(F.col("at") - 3, F.lit(1)),
                                            F.least(F.col("at") - 1, F.lit(3))), " ").alias("before"),
                       F.array_join(F.slice("words", F.col("at") + 1, 2), " ").alias("after"))
    found = near.select("*", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).alias("value"))
    inner = F.expr("substring_index(word, value, 1)")
    return found.filter(F.col("value").rlike("[0-9]")).select(
        *keys, "value", F.concat_ws(" ", "before", inner).alias("before"), "after", F.lit("").alias("name"))


def common_words(docs: DataFrame, text: str = "text", n: int = 400) -> list[str]:
    """The most frequent words of four letters or more among the neighbours of candidates."""
    near = docs.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^a-z]+")).alias("w"))
    rows = near.filter("length(w) >= 4").groupBy("w").count().orderBy(F.desc("count"), "w").limit(n).collect()
    return [r.w for r in rows]


def with_features(found: DataFrame, dictionary: list[str], path: Column | None = None) -> DataFrame:
    """Candidates with the numbers that the forest looks at."""
    value, size = F.col("value"), F.length("value").cast("double")
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(dictionary) or "$^", ""))
    path = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    number = lambda flag: F.coalesce(flag, F.lit(False)).cast("double")
    return found.withColumns({
        "n_chars": size,
        "transitions": (count("(?<=[0-9])(?=[A-Za-z])") + count("(?<=[A-Za-z])(?=[0-9])")) / size,
        "case_changes": count("(?<=[a-z])(?=[A-Z])") / size,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "digit_share": count("[0-9]") / size,
        "symbol_share": count("(?<=[A-Za-z0-9])[!#$%^&*+?~]") / size,
        "dictionary_share": 1 - covered / size,
        "path_marks": count("[/@.:]"),
        "test_path": number(path.rlike("(?i)(test|example|sample|fixture|docs?/)")),
        "credential_near": number(F.col("before").rlike(CREDENTIAL_NAMES)),
        "neutral_near": number(F.concat_ws(" ", "before", "after").rlike(NEUTRAL_NAMES)),
        "assigned": number(F.col("before").rlike("[=:]\\s*[\"']?$") | (F.col("name") != "")),
        "password_name": number(F.col("before").rlike(PASSWORD_NAMES)),
        "quoted": number(F.col("before").rlike("[\"']$")),
        "placeholder": number(value.rlike(PLACEHOLDER) | (~F.col("before").rlike("[\"']$") & value.rlike("^[A-Za-z_][\\w.]*[(\\[]")))})


def train(findings: DataFrame, n_trees: int = 20, max_rows: int = 50_000):
    """A forest fitted to at most ``max_rows`` labelled findings, half of them for each label and
    chosen by a hash; without findings of both kinds, the one label there is (0 if none)."""
    rows = findings.filter("label is not null").select("label", *FEATURES, F.xxhash64("value", "before", "after").alias("order"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return next(iter(counts), 0.0)
    # Equal findings share a hash, so that each label needs a sample of its own.
    positive, negative = (rows.filter(F.col("label") == label).orderBy("order").limit(max_rows // 2).drop("order") for label in (1, 0))
    rows = positive.union(negative)
    weight = F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=n_trees, maxDepth=8, seed=5, weightCol="weight", featureSubsetStrategy="onethird"),
    ]).fit(rows.withColumn("weight", weight))


def judge(found: DataFrame, model) -> DataFrame:
    """``found`` with ``probability`` that the value is a credential."""
    if isinstance(model, float):
        return found.withColumn("probability", F.lit(model))
    return model.transform(found).withColumn("probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "prediction")


def scan(docs: DataFrame, text: str = "text", path: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in the texts with its features and ``probability``; the other
    columns of ``docs`` are carried along.

    The forest is trained on ``labelled``: ``text`` around a finding, its ``path`` and its
    ``label`` (1: credential, 0: not).  Left out, ``labelled_examples`` takes its place."""
    found = materialize(find_candidates(docs, text), "secret-candidates")
    labelled = labelled_examples(docs.sparkSession) if labelled is None else labelled
    known = materialize(find_candidates(labelled.select("text", "path", F.col("label").cast("double"))), "labelled-findings")
    dictionary = sorted({*common_words(found), *common_words(known)})
    model = train(with_features(known, dictionary, F.col("path")))
    return judge(with_features(found, dictionary, F.col(f"`{path}`") if path else None), model)


def redact(docs: DataFrame, text: str = "text", threshold: float = 0.5, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential replaced by ``mask``; nothing else changes.

    A credential is masked wherever it stands in its text; one that could be a common word or
    number, only where it is assigned.  Only distinct texts with a credential take part in the
    join, so that repeated rows, ids that occur twice and null texts keep their rows."""
    key = F.xxhash64(F.col(f"`{text}`"))
    found = scan(docs.select(key.alias("_text"), F.col(f"`{text}`").alias("text"))).filter(F.col("probability") >= threshold)
    rare = (F.length("value") >= 8) & F.col("value").rlike("[0-9]") & F.col("value").rlike("\\p{L}")
    name = F.when(rare, "").otherwise(F.col("name"))
    # Longest first, as one value can be part of another.
    change = F.struct((-F.length("value")).alias("order"), F.concat(name, "value").alias("old"), F.concat(name, F.lit(mask)).alias("new"))
    found = materialize(found.groupBy("_text").agg(F.array_sort(F.collect_set(change)).alias("_values")), "secrets")
    clean = F.aggregate("_values", F.col(f"`{text}`"), lambda t, v: F.replace(t, v["old"], v["new"]))
    marked = docs.withColumn("_key", key).join(found, F.col("_key") == F.col("_text"), "left")
    return marked.select(*(F.coalesce(clean, F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`")
                           for c in docs.columns))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate in the documents, as a hash, with the forest's probability and verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return scan(docs, path="source").select(
        "doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("n_chars"),
        "probability", (F.col("probability") >= 0.5).alias("is_secret"))
