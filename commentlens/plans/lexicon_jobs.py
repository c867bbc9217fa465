"""Jobs that extend the lexicon."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.text import chain_tokens
from commentlens.operators.lemma_guesses import guess_lemmas, learn_endings, with_guesses
from commentlens.operators.lemmas import preferred_lemmas
from commentlens.plans.corpus_jobs import labelled_corpora
from commentlens.plans.inputs import Inputs
from commentlens.session import materialize, shared_dir


def looked_up_forms(inp: Inputs) -> DataFrame:
    """Every distinct token (``form``) that lemmatising the comments and the labelled texts looks up."""
    texts = inp.comments.select(F.col("comment").alias("text")).union(
        labelled_corpora(inp.spark, inp.tables_dir).select("text")).distinct()
    return texts.select(F.explode(chain_tokens("text", inp.stopwords, inp.alphabet)).alias("form")).distinct()


def guess_unknown_lemmas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Guessed lemmas of all words in use that the lexicon lacks, and of known ones as a test.

    Part ``unknown`` holds the words without a lemma.  For part ``hidden`` a tenth of the known
    forms, chosen by a hash, is kept from the learner, so that guess and lemma can be compared.
    A lexicon with the guesses added is written to ``out_dir``, as a table that every text job reads.
    """
    inp = Inputs(spark, tables_dir)
    known = materialize(preferred_lemmas(inp.lexicon), "known-forms")
    forms = materialize(looked_up_forms(inp), "forms")
    extended = os.path.join(out_dir or shared_dir(spark, "extended-lexicon"), "lexicon.parquet")
    with_guesses(inp.lexicon, forms).write.mode("overwrite").parquet(extended)
    unknown = spark.read.parquet(extended).join(known.select("form"), "form", "left_anti").select(
        F.lit("unknown").alias("part"), "form", F.lit(None).cast("string").alias("lemma"), F.col("lemma").alias("guess"))

    is_hidden = F.conv(F.left(F.md5("form"), F.lit(8)), 16, 10).cast("long") % 10 == 0
    hidden = known.filter(is_hidden)
    learned = learn_endings(known.filter(~is_hidden).withColumn("rank", F.lit(0)))
    return unknown.unionByName(hidden.join(guess_lemmas(hidden, learned), "form").select(
        F.lit("hidden").alias("part"), "form", "lemma", "guess"))
