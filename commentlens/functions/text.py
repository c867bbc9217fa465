"""Text expressions: white space, cleaning, stop words and tokens.

Everything here returns a Column built from Spark's own string, regex and
higher-order functions, so it runs inside the JVM with whole-stage codegen where
Spark allows it; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode (and Python's str.isspace) treats as white space:
# tab, LF, VT, FF, CR, the separators U+001C-U+001F, space, U+0085, no-break
# space, U+1680, U+2000-U+200A, line and paragraph separators, U+202F, U+205F
# and U+3000.  Java's \s alone covers only six of them.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS = WHITESPACE_CLASS
NOT_WS = WHITESPACE_CLASS.replace("[", "[^", 1)

# Default alphabet of the cleaner: А (U+0410) to я (U+044F) and ё (U+0451).
# Capital Ё (U+0401) is deliberately outside it, as in the original cleaner.
DEFAULT_ALPHABET = r"\x{0410}-\x{044F}\x{0451}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def flatten_whitespace(c: Column | str) -> Column:
    """Trim, split into lines at '\\n', collapse white space runs inside each
    line, and join the lines with one space.  Blank interior lines each leave an
    extra space.  Null stays null."""
    lines = F.split(strip_ws(c), "\n")
    flat_lines = F.transform(
        lines, lambda line: F.regexp_replace(strip_ws(line), f"{WS}+", " "))
    return F.array_join(flat_lines, " ")


def clean_text(c: Column | str, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Null becomes ''; every run of characters outside the alphabet becomes one
    space; then lower-case.  Nothing is trimmed."""
    kept = F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"[^{alphabet}]+", " ")
    return F.lower(kept)


def _split_words(c: Column) -> Column:
    return F.filter(F.split(c, f"{WS}+"), lambda w: w != F.lit(""))


def remove_stopwords(c: Column | str, stopwords: Iterable[str]) -> Column:
    """Split at white space, drop exact stop-word matches, rejoin with one space.
    Order and repeats of the other words stay."""
    stop = sorted(set(stopwords))
    words = F.filter(_split_words(_col(c)), lambda w: ~w.isin(stop))
    return F.array_join(words, " ")


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at runs of white space, dropping empty pieces.
    Null, empty and blank text give an empty list."""
    return _split_words(F.lower(F.coalesce(_col(c), F.lit(""))))


def filter_tokens(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop tokens that start with an ASCII digit or equal a stop word."""
    stop = sorted(set(stopwords))
    return F.filter(_col(tokens), lambda t: ~t.isin(stop) & ~t.rlike("^[0-9]"))


def chain_tokens(c: Column | str, stopwords: Iterable[str],
                 alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Tokens of the lemma chain before lemmatising: clean, drop stop words,
    tokenize, then drop digit-led tokens and stop words."""
    return filter_tokens(_split_words(clean_text(c, alphabet)), stopwords)


def with_sql_classes(sql: str) -> str:
    """Fill ``$WS`` (the white-space class) and ``$ALPHA`` (the default alphabet)
    into SQL text; both classes are valid in Java and RE2 regular expressions."""
    return sql.replace("$WS", WHITESPACE_CLASS).replace("$ALPHA", DEFAULT_ALPHABET)
