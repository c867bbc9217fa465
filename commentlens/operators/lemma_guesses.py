"""Normal forms of words that the lexicon lacks, guessed from their endings.

Every known form teaches a rule: cut some letters at the end and add others.  The rule counts
for all endings of the form that hold the cut letters.  A new word follows the commonest rule
of the longest ending that enough known forms share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.operators.lemmas import preferred_lemmas

LONGEST_ENDING = 6
LEAST_FORMS = 3


def learn_endings(lexicon: DataFrame, longest: int = LONGEST_ENDING, least: int = LEAST_FORMS) -> DataFrame:
    """(ending, cut, added) from the preferred lemmas of a lexicon (form, lemma, rank).

    An ending needs ``least`` forms.  Among equally common rules the one that cuts less, then
    the smaller addition, is taken.  The empty ending, which fits every word, leaves it as it is
    unless the lexicon teaches otherwise.
    """
    size, short = F.length("form"), F.least(F.length("form"), F.length("lemma"))
    same = F.size(F.filter(F.sequence(F.lit(0), short), lambda i: F.left("form", i) == F.left("lemma", i))) - 1
    rules = preferred_lemmas(lexicon).select("form", (size - same).alias("cut"), F.substring("lemma", same + 1, F.length("lemma")).alias("added"))
    lengths = F.sequence(F.col("cut"), F.least(size, F.lit(longest)))
    endings = rules.filter(F.col("cut") <= longest).select(
        F.explode(F.transform(lengths, lambda n: F.right("form", n))).alias("ending"), "cut", "added")
    counts = endings.groupBy("ending", "cut", "added").agg(F.count("*").alias("n"))
    best = F.min_by(F.struct("cut", "added"), F.struct(-F.col("n"), F.col("cut"), F.col("added")))
    return counts.groupBy("ending").agg(best.alias("rule"), F.sum("n").alias("n_forms")).filter(
        F.col("n_forms") >= least).select("ending", "rule.cut", "rule.added")


def guess_lemmas(forms: DataFrame, rules: DataFrame, form: str = "form", longest: int = LONGEST_ENDING) -> DataFrame:
    """(form, guess) for every distinct non-null form.  Without a rule that fits, the guess is the form.
    Endings of up to ``longest`` letters are tried.

    Each form meets the few rules of its own endings in an equi-join, so the work grows with
    the forms and not with the rules.
    """
    words = forms.select(F.col(form).alias("form")).filter("form is not null").distinct()
    endings = F.transform(F.sequence(F.lit(0), F.least(F.length("form"), F.lit(longest))), lambda n: F.right("form", n))
    fitting = words.select("form", F.explode(endings).alias("ending")).join(rules, "ending", "left")
    best = fitting.groupBy("form").agg(
        F.max_by(F.struct("cut", "added"), F.when(F.col("cut").isNotNull(), F.length("ending"))).alias("rule"))
    changed = F.concat(F.left("form", F.length("form") - F.col("rule.cut")), F.col("rule.added"))
    return best.select("form", F.coalesce(changed, "form").alias("guess"))


def with_guesses(lexicon: DataFrame, forms: DataFrame, form: str = "form") -> DataFrame:
    """The lexicon (form, lemma, rank) with a guessed lemma for every one of ``forms`` that it doesn't know.

    Known forms keep their readings.  A form whose only lemma is null is not known.
    """
    known = preferred_lemmas(lexicon).select("form")
    unknown = forms.select(F.col(form).alias("form")).join(known, "form", "left_anti")
    guessed = guess_lemmas(unknown, learn_endings(lexicon)).select("form", F.col("guess").alias("lemma"), F.lit(0).alias("rank"))
    return lexicon.filter("lemma is not null").select("form", "lemma", "rank").unionByName(guessed)
