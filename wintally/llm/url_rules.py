"""Allow and block addresses by pattern rules.

A rule such as ``example.org/de/`` names a host, which stands for its subdomains
too, and the start of a path.  ``*`` in a rule stands for any characters.

Few of many rules can fit an address.  So each rule is filed under one word that
every fitting address must have, the one that fewest addresses have.  An address
looks up its words there, and only the rules found are run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
# Words that end inside the rule: one cut off by its end or by * may go on in the address.
WHOLE_WORD = r"(?<![\p{L}\p{N}*])[\p{L}\p{N}]+(?=[^\p{L}\p{N}*])"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address, both empty if it is null or
    has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _words(text: Column, pattern: str) -> Column:
    """The distinct words of a text, and the empty word, which every text has."""
    return F.array_union(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array(F.lit("")))


def _compiled(rules: DataFrame) -> DataFrame:
    """_rule, _verdict, _place (host and path) and _pattern of every distinct rule."""
    host = F.translate(F.regexp_extract("rule", "(?s)^[^/]*", 0), UPPER, LOWER)
    place = F.concat(host, F.regexp_extract("rule", "(?s)/.*$", 0))
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("_verdict"))
    escaped = F.regexp_replace(F.col("_place"), r"([^\p{L}\p{N}*])", r"\\$1")
    pattern = F.concat(F.lit(r"(?s)^([^/]*\.)?"), F.replace(escaped, F.lit("*"), F.lit(".*")))
    return rules.select(F.col("rule").alias("_rule"), "_verdict", place.alias("_place")).withColumn("_pattern", pattern)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``rule`` and ``verdict``.  The longest rule that fits
    wins; of equally long ones that with the smaller verdict, then the smaller text.
    An address that no rule fits has a null rule and the default verdict, and so have
    null addresses and those without ``://``.  Null rules are ignored; a rule given
    with several verdicts has the smallest.  Rows are neither merged nor dropped, and
    columns of ``pages`` that have the name of a result are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.withColumns({"_host": host, "_path": path})
    places = pages.select("_host", "_path", F.concat("_host", "_path").alias("_at")).where("_host <> ''")
    seen = places.select("_host", "_path", "_at", F.explode(_words(F.col("_at"), WORD)).alias("_word"))

    rules = _compiled(rules)
    filed = rules.withColumn("_word", F.explode(_words(F.col("_place"), WHOLE_WORD)))
    known = filed.select("_word").distinct()
    uses = seen.join(known, "_word").groupBy("_word").agg(F.count("*").alias("_uses"))
    # The empty word is for rules without any other.
    order = F.struct(F.col("_word") == "", F.coalesce("_uses", F.lit(0)), "_word")
    rarest = filed.join(uses, "_word", "left").groupBy("_rule", "_verdict", "_pattern").agg(F.min_by("_word", order).alias("_word"))

    fits = seen.join(rarest, "_word").where(F.regexp_like("_at", F.col("_pattern")))
    best = F.min(F.struct((-F.length("_rule")).alias("_n"), "_verdict", "_rule")).alias("_best")
    found = fits.groupBy("_host", "_path").agg(best)
    judged = pages.join(found, ["_host", "_path"], "left")
    results = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_best._rule"),
               "verdict": F.coalesce("_best._verdict", F.lit(default))}
    kept = [c for c in pages.columns if c not in (*results, "_host", "_path")]
    return judged.select(*kept, *(value.alias(name) for name, value in results.items()))
