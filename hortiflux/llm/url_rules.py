"""Allow and block rules for URLs, matched by hashed host and path expressions.

Every URL is expanded into the host suffixes and path prefixes that a rule
could name.  The expressions meet the rules in an equi-join on a short prefix
of their SHA-256 digest; the full digest then confirms a match, and of several
matching rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8  # hex digits of the digest that the join compares


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``key``, host, path, the deciding rule and the verdict.

    ``rules`` has the columns host, path and verdict (allow or block).  A rule
    fits its host and all subdomains if the URL's path starts with the rule's
    path.  The rule with the longest text wins, then the longest host, then
    block over allow.  Without a fitting rule ``rule`` is null and ``default``
    is the verdict; so it is for a null URL or one without ``://``, whose host
    and path are empty.  Repeated pages give repeated rows, repeated rules count
    once, rules with a null part are ignored, and other columns are not read.
    """
    rules = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict")).dropna().where("rule_host != ''").distinct()
    shape = F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("length"))
    # Distinct (host labels, path length) pairs: bounded by the longest host times the longest path.
    shapes = [r[0] for r in rules.select(shape).distinct().collect()]
    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not shapes:
        return judged.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    rules = rules.select(
        F.sha2(F.concat("rule_host", "rule_path"), 256).alias("rule_digest"),
        F.struct(F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                 (F.col("rule_verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
                 F.col("rule_verdict").alias("verdict")).alias("fit"))
    rules = rules.withColumn("prefix", F.substring("rule_digest", 1, _PREFIX_DIGITS))
    wanted = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length")) for s in shapes])
    labels = F.size(F.split("host", r"\."))
    expressions = F.transform(
        F.filter(wanted, lambda s: (s["labels"] <= labels) & (s["length"] <= F.length("path"))),
        lambda s: F.sha2(F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                                  F.substring(F.col("path"), F.lit(1), s["length"])), 256))
    fits = (judged.where("host != ''").select("host", "path").distinct()
            .select("host", "path", F.explode(expressions).alias("digest"))
            .withColumn("prefix", F.substring("digest", 1, _PREFIX_DIGITS))
            .join(rules, "prefix").where("digest = rule_digest")
            .groupBy("host", "path").agg(F.max("fit").alias("fit")))
    return judged.join(fits, ["host", "path"], "left").select(
        key, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
