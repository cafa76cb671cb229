"""Allow and block rules for hosts and paths, by a sorted range join.

A host written backwards with a dot after each label ("net.example.www.")
starts with the key of every domain above it, so the hosts that a rule covers
form an interval, and intervals of different rules are nested or apart.
Sorting rule boundaries among the distinct hosts and carrying the last boundary
forward gives each host the stack of rules that are open there.  The path, and
then the length, decide among a stack's rules for each URL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.llm.tables import stored


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    """From the first :// up to / ? # or the end, A-Z in lower case; '' without ://."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end; '' without ://."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules open from `key` on, for both ends of each rule host's interval."""
    at = F.locate("/", F.col("rule"))
    parsed = rules.where("rule is not null").select(
        "rule", "verdict", reversed_key(F.substr("rule", F.lit(1), at - 1)).alias("host_key"),
        F.substr("rule", at).alias("path"),
    ).distinct()
    of_host = parsed.groupBy("host_key").agg(F.collect_set(F.struct("rule", "path", "verdict")).alias("own"))
    # A key's own prefixes of whole labels name the domains above it.
    labels = F.split(F.rtrim("host_key", F.lit(".")), r"\.")
    above = of_host.select(
        "host_key",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")),
        )).alias("outer_key"),
    ).join(of_host.select(F.col("host_key").alias("outer_key"), "own"), "outer_key")
    inside = above.groupBy("host_key").agg(F.flatten(F.collect_list("own")).alias("stack"))
    outside = above.groupBy("host_key").agg(
        F.flatten(F.collect_list(F.when(F.col("outer_key") != F.col("host_key"), F.col("own")))).alias("stack")
    )
    # "/" is the character after ".", so this is the first key beyond the interval.
    end = F.concat(F.rtrim("host_key", F.lit(".")), F.lit("/"))
    return inside.select(F.col("host_key").alias("key"), "stack").unionByName(outside.select(end.alias("key"), "stack"))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) for the distinct `hosts.host` that any rule covers."""
    boundaries = _boundaries(rules)
    points = boundaries.select("key", F.lit(None).cast("string").alias("host"), "stack").unionByName(
        hosts.select(reversed_key(F.col("host")).alias("key"), "host", F.lit(None).cast(boundaries.schema["stack"].dataType).alias("stack"))
    )
    # Each slice is a range of keys; slices are swept side by side.
    sliced = stored(points.repartitionByRange("key").withColumn("slice", F.spark_partition_id()), "url_sweep")
    # What is open where a slice starts: the last boundary of the slices before it.
    # There is one row for each slice.
    ends = sliced.groupBy("slice").agg(
        F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last")
    ).select("slice", F.last("last", ignorenulls=True).over(
        Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ).alias("carried"))
    sweep = Window.partitionBy("slice").orderBy("key", F.col("host").isNotNull())
    return (
        sliced.withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
        .where("host is not null")
        .join(F.broadcast(ends), "slice")
        .select("host", F.coalesce("open", "carried").alias("stack"))
        .where(F.size("stack") > 0)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """(row, host, path, rule, verdict) for each row of `pages`; `row` holds its columns.

    `rules` has rule ("example.net/en/": a host, and a path from its slash on)
    and verdict.  The longest rule whose host is the URL's or a domain above it
    and whose path starts the URL's path wins; without one `rule` is NULL and
    the verdict `default`.  NULL URLs and URLs without :// have an empty host.
    """
    judged = pages.select(
        F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    stacks = stored(open_rules(judged.select("host").distinct(), rules), "open_rules")
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return judged.join(stacks, "host", "left").withColumn("best", best).select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
