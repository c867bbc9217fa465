"""Labelled findings for the secret scan: made-up credentials and look-alikes in context.

Each example is a short text with one finding.  Its label says how the finding was made, as
a credential or as something else, and doesn't depend on what the scan measures of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How credentials stand in code, settings and messages.
CREDENTIALS = [
    '{name} = "{hex}"', "{name}: '{mixed}'", "{name}={mixed}", "export {name}={hex}", '{name} = "{symbols}"',
    '"{name}": "{mixed}",', 'curl -H "Authorization: Bearer {mixed}"', "use {prefix}_{mixed} for this",
    '{password} = "{word}{digit}!"', '{password} = "{word} {word2}, {word}"', "{password}={symbols};user=admin",
    "<{password}>{word}{digit}$</{password}>", "{password}: {word}{number}", "'{password}': '{symbols}'", "{password}={letters}${word}!{letters}",
    "https://{word}.example.com/?{name}={hex}",
]
# What looks like a credential or is assigned to the name of one, and isn't.
LOOK_ALIKES = [
    "see commit {hex} of {word}", 'checksum = "{hex}"', "sha256: {hex}", "the file {hex} is missing", "etag {hex}",
    "order {number}{number} of {word}", "{number}{number}", "{word}.{digit}@mail{digit}.example.com",
    "{letters}.{digit}@mail{digit}.example.com", "{letters}{digit}@{letters}.example.org", "invoice {word}-{number}-{number}",
    "https://example.com/{word}/{number}/{word2}.html", "docs/{letters}/2026-04-{number}-{word2}.md", "{word}_{word2}_{word}_{digit}",
    "{name} = None", "{name} = get_{name}(user)", "{password} = get_{password}({word})", "{password}: str", "max_{name}s = {number}",
    '{name} = "<your {name}>"', '{password} = "********"', "{password} = os.environ['{word}']", "{name} = ${{word}}", "{password}=${name}",
    "the {name}: {word} and {word2}", "{name}: {word}", '{name} = "{word}"', "{password}: {word}",
]
WORDS = ["winter", "market", "garden", "letter", "silver", "bridge", "people", "orange", "system", "travel", "answer", "coffee"]
NAMES = ["token", "api_key", "apiKey", "secret", "client_secret", "access_key", "auth_token", "private_key", "credential"]
PASSWORD_NAMES = ["password", "passwd", "pwd", "db_password"]
PREFIXES = ["key", "live", "pat", "sk"]


def labelled_examples(spark: SparkSession, n: int = 8000) -> DataFrame:
    """``n`` examples, equal in every run: ``form`` (what the text was made from), ``text``,
    ``path`` (where it was found) and ``label`` (1: credential)."""
    draw = lambda salt: F.xxhash64("id", F.lit(salt))
    pick = lambda values, salt: F.get(F.array(*map(F.lit, values)), F.pmod(draw(salt), F.lit(len(values))))
    hexed = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(hexed))
    length = F.pmod(draw("length"), F.lit(25)).cast("int")
    credential = F.pmod(draw("label"), F.lit(2)) == 0
    parts = {
        "{name}": pick(NAMES, "name"), "{password}": pick(PASSWORD_NAMES, "password"), "{prefix}": pick(PREFIXES, "prefix"),
        "{word}": pick(WORDS, "word"), "{word2}": pick(WORDS, "word2"), "{digit}": F.pmod(draw("digit"), F.lit(100)).cast("string"),
        "{number}": F.lpad(F.pmod(draw("number"), F.lit(10**8)).cast("string"), 8, "1"),
        "{letters}": F.translate(F.substring(hexed, F.lit(30), length % 7 + 3), "0123456789abcdef", "etaoinshrdlucmfw"),
        "{hex}": F.substring(hexed, F.lit(1), F.when(length < 8, 32).when(length < 20, 40).otherwise(64)),
        "{mixed}": F.substring(F.regexp_replace(coded, "[+/=]", ""), F.lit(1), length + 14),
        "{symbols}": F.translate(F.substring(coded, F.lit(1), length + 8), "+/=AbCd", "!#$%^&*")}
    text = F.col("form")
    for name, value in parts.items():
        text = F.replace(text, F.lit(name), value)
    text = F.concat_ws(" ", pick(WORDS, "before"), text, pick(WORDS, "after"))
    text = F.when(F.pmod(draw("case"), F.lit(8)) == 0, F.upper(text)).otherwise(text)
    # Test files hold look-alikes more often than credentials.
    tested = F.pmod(draw("path"), F.lit(12)) < F.when(credential, 1).otherwise(4)
    return spark.range(n, numPartitions=4).withColumn(
        "form", F.when(credential, pick(CREDENTIALS, "form")).otherwise(pick(LOOK_ALIKES, "form"))).select(
        "form", text.alias("text"), F.when(tested, "tests/data").otherwise("src/app").alias("path"),
        credential.cast("double").alias("label"))
