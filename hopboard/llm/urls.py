"""Allow and block rules for URLs, matched by hash prefixes of host suffixes and path prefixes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host, then path, of the first "://" on; neither may hold "/", "?" or "#" beyond its own start.
_PARTS = r"://([^/?#]*)([^?#]*)"


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the host, path, rule and verdict of each URL.

    ``rules`` has the string columns host, path and action. A rule fits its host and
    every subdomain of it when the URL's path starts with the rule's path. The
    longest fitting rule decides (host and path together, then the longer host;
    of equal rules, ``block`` wins); its text becomes ``rule``. Where none fits,
    ``rule`` is null and the verdict ``default``. A URL that is null or has no
    "://" has an empty host and path. Rules with a null are left out. Repeated
    pages stay repeated; columns of ``pages`` named like a new one are replaced.

    Every different (host, path) is expanded once into the host suffixes and
    path prefixes that rules of these lengths could name. The expansions meet
    the rules on the first 32 bits of their SHA-256 digests, and the full digest
    confirms. Rules are joined like any table, so their number is free; Spark
    broadcasts them only while they are small.
    """
    rules = rules.select("host", "path", "action").dropna().select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), F.size(F.split("host", r"\.")).alias("labels"), "action")
    shapes = rules.select("labels", "path_length").distinct()
    sizes = shapes.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    rules = rules.groupBy("rule", "host_length").agg(F.max("action").alias("action")).withColumn(
        "digest", _digest(F.col("rule")))
    # Rules that share the first 32 bits by chance lie together; with a billion rules that is hardly ever more than four.
    rules = rules.groupBy(_short(F.col("digest")).alias("short")).agg(
        F.collect_list(F.struct("digest", "rule", "host_length", "action")).alias("candidates"))

    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    parsed = pages.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(url_col, _PARTS, 1), upper, lower), F.lit("")),
        "path": F.coalesce(F.regexp_extract(url_col, _PARTS, 2), F.lit("")),
    })
    labels = F.split("host", r"\.")
    suffixes = F.filter(
        F.array(*[F.when(F.size(labels) >= n, F.substring_index("host", ".", -n)) for n in sorted(sizes[0])]),
        lambda x: x.isNotNull())
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(sizes[1])]),
        lambda x: x.isNotNull())
    expanded = (
        parsed.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", _digest(F.concat("suffix", "prefix")))
        .select("host", "path", "digest")
    )
    confirmed = F.filter("candidates", lambda rule: rule["digest"] == F.col("digest"))
    fits = expanded.withColumn("short", _short(F.col("digest"))).join(rules, "short").select(
        "host", "path", F.inline(confirmed))
    rank = F.struct(F.length("rule"), "host_length")
    judged = fits.groupBy("host", "path").agg(
        F.max_by("rule", rank).alias("rule"), F.max_by("action", rank).alias("verdict"))
    return parsed.drop("rule", "verdict").join(judged, ["host", "path"], "left").fillna(default, ["verdict"])
