"""URL filtering by host rules and by templates learned from the URLs that rules decide.

The paths of each host form a tree.  Segments that vary from page to page
become wildcards, and branches whose decided URLs are blocked about as often
as their parent's are merged.  A URL without a rule is blocked if its template
is almost purely blocked, where few decided URLs count for little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.sources.sinks import checkpointed

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, in small letters; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits a URL, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, rules: dict[str, str], url: str = "url", min_kinds: int = 10, smoothing: float = 4.0, pure: float = 0.8,
) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule``, ``template`` and ``verdict``.

    Trees are as deep as the paths branch.  Digits in a segment are a wildcard;
    a whole segment is one if its parent has at least ``min_kinds`` different
    segments that occur fewer than three times on average.  The blocked share of
    a template counts ``smoothing`` URLs at the share of its parent; from
    ``pure`` on the template is blocked.  Null URLs and those without a host
    have an empty one and are judged together.  Columns of ``pages`` named like
    a new one are replaced.
    """
    new = {"host", "path", "rule", "template", "verdict"}
    kept = [c for c in pages.columns if c.lower() not in new or c == url]
    parsed = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "*"))
    parsed = parsed.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("rule"), shape.alias("shape"))
    blocked_rules = [r for r, verdict in rules.items() if verdict == BLOCK]

    tree = parsed.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("rule").alias("decided"),
        F.count(F.when(F.col("rule").isin(blocked_rules), 1)).alias("blocked"),
    )
    tree = checkpointed(tree)
    totals = tree.agg(F.sum("decided").alias("decided"), F.sum("blocked").alias("blocked")).first()
    # at most a half, so that no host is blocked for what others do
    share = min(0.5, (totals["blocked"] or 0) / max(1, totals["decided"] or 0))
    branch = ["host", "template"]

    def smoothed(rows: DataFrame, depth: int) -> DataFrame:
        """Draw every template's share from its parent's towards that of its own URLs, and see whether it goes on below ``depth``."""
        sums = rows.groupBy(*branch).agg(
            F.sum("decided").alias("d"), F.sum("blocked").alias("b"),
            ((F.count(F.lit(1)) > 1) & (F.max(F.size("shape")) > depth)).alias("branches"),
        )
        drawn = (F.col("b") + smoothing * F.col("share")) / (F.col("d") + smoothing)
        return checkpointed(rows.drop("branches").join(sums, branch).withColumn("share", drawn).drop("d", "b"))

    depth, learned = 0, []
    tree = smoothed(tree.withColumn("template", F.lit("")).withColumn("share", F.lit(share)), depth)
    while True:
        # a path without others beside it keeps the rest of its segments
        rest = F.concat_ws("", F.transform(F.slice("shape", depth + 1, F.greatest(F.size("shape") - depth, F.lit(0))), lambda s: F.concat(F.lit("/"), s)))
        learned.append(tree.filter(~F.col("branches")).select("host", "shape", F.concat("template", rest).alias("template"), "share"))
        tree = tree.filter("branches").withColumn("segment", F.coalesce(F.get("shape", F.lit(depth)), F.lit("")))
        if tree.isEmpty():
            break
        branches = tree.groupBy(*branch, "segment").agg(*[F.sum(c).alias(c) for c in ("n", "decided", "blocked")])
        parents = branches.groupBy(*branch).agg(
            F.count(F.lit(1)).alias("kinds"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "decided", "blocked")]
        )
        usual = F.try_divide("all_blocked", "all_decided")
        away = F.abs(F.try_divide("blocked", "decided") - usual)
        similar = (F.col("kinds") > 1) & (away <= 2 * F.sqrt(F.try_divide(usual * (1 - usual), "decided")))
        varies = (F.col("kinds") >= min_kinds) & (F.col("all_n") < 3 * F.col("kinds"))
        name = (
            F.when(F.col("segment") == "", "").when(varies, "/*").when(F.coalesce(similar, F.lit(False)), "/~")
            .otherwise(F.concat(F.lit("/"), "segment"))
        )
        named = branches.join(parents, branch).select(*branch, "segment", name.alias("name"))
        tree = tree.join(named, [*branch, "segment"]).withColumn("template", F.concat("template", "name")).drop("name", "segment")
        depth += 1
        tree = smoothed(tree, depth)
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    verdict = F.coalesce(by_rule, F.when(F.col("share") >= pure, BLOCK).otherwise(ALLOW))
    judged = parsed.join(reduce(DataFrame.union, learned), ["host", "shape"])
    return judged.select("page.*", "host", "path", "rule", "template", verdict.alias("verdict"))
