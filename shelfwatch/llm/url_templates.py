"""Allow or block pages by URL rules and, where no rule fits, by the record of similar paths.

Each host has a tree of path segments.  A segment that few of its siblings'
pages share (a number, an id, a title) becomes the wildcard ``*``, so paths turn
into templates such as ``/en/*``.  Sibling branches are judged together unless a test
on their labelled pages tells their rates of blocked ones apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.common import checkpoint
from shelfwatch.llm.lines import LOWER, UPPER

STRENGTH = 5.0  # labelled pages that the prior is worth
DIFFERENT = 1.96  # standard errors between the rates of two branches that are kept apart

#: Everything before the first "://", then the host, then the path.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for NULL and for URLs without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, PARTS, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that covers the host or a parent domain and starts the path; else NULL."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def with_templates(pages: DataFrame, host: str, path: str, min_share: float = 0.02, min_pages: int = 5) -> DataFrame:
    """Add ``template``: the path with wildcards for variable segments.

    From the root down, a segment keeps its name if it has ``min_pages`` pages
    and ``min_share`` of those below the same parent on the same host.  The
    tree grows as deep as paths go.  Where a branch has too few pages for any
    segment below it to keep its name, all of these are wildcards at once.
    """
    parts, total = "parts", "total"
    rows = pages.withColumn(parts, F.split(F.regexp_replace(F.col(path), "^/|/$", ""), "/", -1)).withColumn("template", F.lit(""))
    level, grows = 0, True
    while grows:
        segment = F.get(F.col(parts), F.lit(level))
        rows = rows.withColumn("segment", F.coalesce(segment, F.lit("")))
        counts = rows.groupBy(host, "template", "segment").agg(F.count("*").alias("n"))
        parents = counts.groupBy(host, "template").agg(F.sum("n").alias(total))
        named = (counts.where(F.col("n") >= min_pages).join(parents, [host, "template"]).where(F.col("n") >= F.col(total) * min_share)
                 .select(host, "template", "segment", F.lit(True).alias("named")))
        rows = rows.join(named, [host, "template", "segment"], "left")
        step = F.when(F.size(parts) <= level, "").otherwise(F.concat(F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*")))
        rows = checkpoint(rows.withColumn("template", F.concat("template", step)).drop("segment", "named"))
        level += 1
        deeper = rows.where(F.size(parts) > level).groupBy(host, "template").agg(F.count("*").alias("n"))
        grows = not deeper.where(F.col("n") >= min_pages).isEmpty()
    rest = F.repeat(F.lit("/*"), F.greatest(F.size(parts) - level, F.lit(0)))
    return rows.withColumn("template", F.concat("template", rest)).drop(parts)


def merge_siblings(branches: DataFrame) -> DataFrame:
    """Number the groups of similar branches of each ``host`` and ``parent`` in a column ``group``.

    ``branches`` has the columns ``template``, ``rate`` and ``labelled``.  In
    the order of their rates, a branch joins the group before it unless it
    differs significantly from all of that group together.  A parent has few
    branches, since each needs a share of its pages.
    """
    start = F.struct(F.array().cast("array<struct<template:string,group:int>>").alias("members"), F.lit(0.0).alias("rate"),
                     F.lit(0.0).alias("size"), F.lit(0).alias("group"))

    def add(so_far: Column, branch: Column) -> Column:
        size = so_far["size"] + branch["size"]
        pooled = (so_far["rate"] * so_far["size"] + branch["rate"] * branch["size"]) / size
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), so_far["size"]) + 1 / branch["size"]))
        apart = F.coalesce(branch["rate"] - so_far["rate"] > DIFFERENT * error, F.lit(False))
        group = so_far["group"] + apart.cast("int")
        members = F.concat(so_far["members"], F.array(F.struct(branch["template"].alias("template"), group.alias("group"))))
        return F.struct(members.alias("members"), F.when(apart, branch["rate"]).otherwise(pooled).alias("rate"),
                        F.when(apart, branch["size"]).otherwise(size).alias("size"), group.alias("group"))

    ordered = F.array_sort(F.collect_list(F.struct("rate", "template", (F.col("labelled") + STRENGTH).alias("size"))))
    groups = branches.groupBy("host", "parent").agg(ordered.alias("all")).select("host", F.inline(F.aggregate("all", start, add)["members"]))
    return branches.join(groups, ["host", "template"])


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], limit: float = 0.5, page_id: str = "page_id",
               url: str = "url") -> DataFrame:
    """Decide for every page whether its URL is allowed.

    Returns ``page_id, host, path, rule, verdict, template, purity``.  A rule
    decides the pages it fits, and those pages are the labelled ones.  Any
    other page is blocked if the smoothed share of blocked pages in its
    template reaches ``limit``.  That share leans on the same template on all
    hosts, and this on all labelled pages.

    NULL URLs and those without ``://`` have an empty host and path and are
    judged like any other host.  Repeated rows each count.  Other columns are
    ignored; an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    rows = rows.withColumn("label", F.when(F.col("rule").isin(block), 1).when(F.col("rule").isNotNull(), 0))
    rows = with_templates(rows, "host", "path")

    blocked, labelled = F.sum("label").cast("double"), F.count("label").cast("double")
    smooth = lambda prior: (F.col("blocked") + STRENGTH * F.coalesce(prior, F.lit(0.0))) / (F.col("labelled") + STRENGTH)
    branches = checkpoint(rows.groupBy("host", "template").agg(F.coalesce(blocked, F.lit(0.0)).alias("blocked"), labelled.alias("labelled")))
    overall = branches.agg(F.try_divide(F.sum("blocked"), F.sum("labelled"))).first()[0] or 0.0
    shared = (branches.groupBy("template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
              .select("template", smooth(F.lit(overall)).alias("prior")))
    branches = branches.join(shared, "template").withColumn("rate", smooth(F.col("prior")))
    branches = merge_siblings(branches.withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")))
    merged = (branches.groupBy("host", "parent", "group")
              .agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"), F.avg("prior").alias("prior"))
              .select("host", "parent", "group", smooth(F.col("prior")).alias("purity")))
    judged = branches.join(merged, ["host", "parent", "group"]).select("host", "template", "purity")
    decided = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow").when(F.col("purity") >= limit, "block").otherwise("allow")
    return (rows.join(judged, ["host", "template"], "left")
            .select("page_id", "host", "path", "rule", decided.alias("verdict"), "template", "purity"))
