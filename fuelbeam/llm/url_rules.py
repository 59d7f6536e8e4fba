"""Allows or blocks URLs by host and path rules, matched over hashed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _prefix(host: Column, path: Column) -> Column:
    """Short hash that expressions are joined on."""
    return F.hash(host, path)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, action)`` for each distinct host and path that a rule fits.

    Each one is expanded into its host suffixes (cut at dots) and path
    prefixes (of the lengths that rule paths have), joined with the rules on a
    short hash and confirmed by the full digest.
    """
    # Bounded by the longest rule path, not by the number of rules.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    parts = urls.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("lengths")).select(
        "host", "path", "suffix", F.explode("lengths").alias("n")
    )
    expressions = parts.select("host", "path", "suffix", F.col("path").substr(F.lit(1), F.col("n")).alias("start"))
    keyed = expressions.select(
        "host", "path", _prefix(F.col("suffix"), F.col("start")).alias("key"), _digest(F.col("suffix"), F.col("start")).alias("digest")
    )
    known = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "action",
        _prefix(F.col("host"), F.col("path")).alias("key"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
    )
    hits = keyed.join(known, "key").where(F.col("digest") == F.col("rule_digest"))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(
        F.length(rule).alias("chars"),
        F.length("rule_host").alias("host_chars"),
        (F.col("action") == "block").alias("blocks"),
        rule.alias("rule"),
        F.col("action").alias("action"),
    )
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.action")


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A
    rule fits its host with all subdomains where the path starts with the
    rule's. The longest fitting rule wins; of equally long ones that with the
    longer host, then ``block``. Without a rule the verdict is ``default``.

    A null url, or one without ``://``, has an empty host and path. Each
    distinct host and path is matched once, so repeated urls cost nothing
    more. Input columns with the names of results are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    rows = pages.select(
        F.struct(*[c for c in pages.columns if c not in results]).alias("row"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    matches = match_rules(rows.select("host", "path").distinct(), rules)
    return rows.join(matches, ["host", "path"], "left").select(
        "row.*", "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )
