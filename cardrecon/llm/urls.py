"""Judging urls by listed rules, and the rest by a tree of path templates learnt from labelled pages.

For every host, path segments that few of its pages share become wildcards, which leaves one template for each
kind of page.  Templates that differ in one branch, at any level, and whose pages are not measurably better or
worse are merged.  A template is rejected when its smoothed share of bad labelled pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.operators.dims import bounded_broadcast
from cardrecon.session import reliable_checkpoint

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest (action, "host/path") rule for a url as a struct of rule and action, or null."""
    out = F.lit(None).cast("struct<rule:string,action:string>")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))).otherwise(out)
    return out


def path_templates(pages: DataFrame, depth: int = 4, share: float = 0.05, least: int = 10) -> DataFrame:
    """``pages`` (page_id, host and path) with ``template``: the path with variable segments as ``*``.

    A segment stays if ``least`` pages of its host have it at its level, which is enough to judge them, or at least
    two pages and ``share`` of those that reach the level.  Wildcards beyond ``depth`` that no such segment follows
    become one ``**``.  All levels are counted together, so deep paths cost no more passes than flat ones.
    """
    rows = reliable_checkpoint(pages.select("page_id", "host", "path")).withColumn("_row", F.monotonically_increasing_id())
    segments = rows.select("*", F.posexplode_outer(F.filter(F.split("path", "/"), lambda s: s != "")).alias("level", "segment"))
    counts = segments.where("level is not null").groupBy("host", "level", "segment").agg(F.count(F.lit(1)).alias("n"))
    counts = reliable_checkpoint(counts.where("n > 1").unionByName(counts.where("n = 1").groupBy("host", "level").agg(F.sum("n").alias("n")), allowMissingColumns=True))
    total = counts.groupBy("host", "level").agg(F.sum("n").alias("total"))
    stays = (counts.where("segment is not null").join(total, ["host", "level"]).where((F.col("n") >= least) | (F.col("n") >= F.col("total") * share))
             .select("host", "level", "segment", F.lit(True).alias("_stays")))
    first = F.coalesce("level", F.lit(0)) == 0  # only a page's first segment carries its other columns
    named = segments.join(bounded_broadcast(stays), ["host", "level", "segment"], "left").select(
        "_row", F.when(first, F.struct("page_id", "host", "path")).alias("page"),
        F.when(F.col("level").isNotNull(), F.struct("level", F.when(F.col("_stays"), F.col("segment")).otherwise("*").alias("name"))).alias("part"))
    out = named.groupBy("_row").agg(F.max("page").alias("page"), F.array_sort(F.collect_list("part")).alias("parts"))
    names = F.col("parts.name")
    after = F.array_position(F.reverse(F.transform(names, lambda s: s != "*")), True)  # 1 if the last segment stays, 0 if none does
    kept = F.greatest(F.lit(depth), F.when(after > 0, F.size(names) - after + 1).otherwise(0)).cast("int")
    shown = F.concat(F.slice(names, F.lit(1), kept), F.when(F.size(names) > kept, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>")))
    return out.select("page.*", F.array_join(F.transform(shown, lambda s: F.concat(F.lit("/"), s)), "").alias("template"))


def rejected_templates(pages: DataFrame, limit: float = 0.5, weight: float = 10.0, apart: float = 1.96) -> DataFrame:
    """Templates (host, template) whose labelled pages are mostly bad.

    ``pages`` has host, template and bad (null where unlabelled).  Templates that differ in one segment, at any level,
    are branches of one place.  A branch whose share of bad pages lies within ``apart`` standard errors of all branches
    there is judged by their common counts, at the place with the most labelled pages.  ``weight`` pages at the
    table's overall share smooth each judgement.
    """
    own = reliable_checkpoint(pages.where("bad is not null").groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad")))
    usual = own.agg(F.sum("n_bad") / F.sum("n")).first()[0] or 0.0
    parts = F.split("template", "/")
    others = F.transform(parts, lambda s, i: F.when(i == F.col("level"), "*").otherwise(s))
    placed = (own.withColumn("level", F.explode(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))))
              .withColumn("place", F.xxhash64(others)))
    pooled = placed.groupBy("host", "level", "place").agg(F.sum("n").alias("all_n"), F.sum("n_bad").alias("all_bad"))
    joint = F.col("all_bad") / F.col("all_n")
    alike = F.abs(F.col("n_bad") / F.col("n") - joint) <= apart * F.sqrt(joint * (1 - joint) / F.col("n")) + 1e-12
    counts = F.coalesce(F.max(F.when(alike, F.struct("all_n", "all_bad"))), F.first(F.struct(F.col("n").alias("all_n"), F.col("n_bad").alias("all_bad"))))
    judged = placed.join(pooled, ["host", "level", "place"]).groupBy("host", "template").agg(counts.alias("by"))
    return judged.where((F.col("by.all_bad") + weight * usual) / (F.col("by.all_n") + weight) >= limit).select("host", "template")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labels: DataFrame, depth: int = 4, share: float = 0.05,
               limit: float = 0.5) -> DataFrame:
    """A verdict on every page's url: page_id, host, path, template, rule and verdict (allow or block).

    ``pages`` needs page_id and url; ``labels`` needs page_id and bad (1 or 0); other columns are ignored.
    ``rules`` are (action, "host/path") pairs that hold for the host and its subdomains where the path
    starts alike; the longest wins.  Urls without a rule are blocked if their template is rejected.

    A url that is null or has no :// has an empty host, path and template, no rule, and is allowed.  Repeated
    pages are judged alike and each returned.  Labels that are null or repeated for a page count once or not
    at all.  Without labels everything without a rule is allowed.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    shaped = reliable_checkpoint(path_templates(parts, depth, share).join(known, "page_id", "left"))
    rejected = rejected_templates(shaped.where("host <> ''"), limit).withColumn("_rejected", F.lit(True))
    return (shaped.join(rejected, ["host", "template"], "left").withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "template", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.action", F.when(F.col("_rejected"), "block").otherwise("allow")).alias("verdict")))
