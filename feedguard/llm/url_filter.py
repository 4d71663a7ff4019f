"""Allow and block rules for URLs, looked up by short digests of host and path prefixes.

A rule names a host and the start of a path, and fits that host and all of its subdomains.
A URL is expanded into its host's suffixes, each with the starts of its path, and these
expressions are joined with the rules on four bytes of their digest. The full digests then
confirm a match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX = 8  # hexadecimal characters


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z in lower case; then up to ``?``, ``#`` or the end. Both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # A zero byte parts host and path, so no other pair gives the same input.
    return F.sha2(F.concat(host, F.lit("\0"), path), 256)


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the text columns ``host``, ``path`` (which may be empty) and ``verdict``.
    Of all fitting rules the one with the longest host and path together decides, of equally
    long ones that with the longer host, then ``block`` before ``allow``. ``rule`` is its host
    and path. URLs without a fitting rule, null ones too, get the verdict ``otherwise``.
    Rules with a null part are ignored. Input columns named like added ones are replaced.
    """
    host, path = url_parts(F.col(url))
    whole = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        _digest(F.col("host"), F.col("path")).alias("full"), F.concat("host", "path").alias("rule"), "verdict",
        F.length("host").alias("host_length"), F.length("path").alias("path_length")).withColumn("prefix", F.substring("full", 1, DIGEST_PREFIX))
    # Only starts of a path that are as long as some rule's path can match.
    lengths = listed.agg(F.collect_set("path_length").alias("lengths"))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    urls = whole.select("host", "path").distinct().join(F.broadcast(lengths))
    expanded = urls.select("host", "path", F.explode(suffixes).alias("suffix"), "lengths").select(
        "host", "path", "suffix", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n"))
    full = _digest(F.col("suffix"), F.substring(F.col("path"), F.lit(1), F.col("n")))
    keyed = expanded.select("host", "path", full.alias("own")).withColumn("prefix", F.substring("own", 1, DIGEST_PREFIX))
    rank = F.struct(F.col("host_length") + F.col("path_length"), "host_length", "verdict")
    best = keyed.join(listed, "prefix").where("own = full").groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return whole.join(best, ["host", "path"], "left").withColumn("rule", F.col("best.rule")).withColumn(
        "verdict", F.coalesce("best.verdict", F.lit(otherwise))).drop("best")
