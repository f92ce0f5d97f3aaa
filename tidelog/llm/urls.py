"""URL filtering by host rules and path templates.

Rules decide the URLs they cover, and their verdicts are the labels that the
rest learns from.  Each host's paths form a tree.  Segments that vary, such as
numbers, become wildcards, and branches whose labels do not tell them apart are
merged.  A template is rejected when nearly all labelled URLs it covers are
blocked, with few labels counting for little.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_table, written

# Host and path that a URL must be under, and the verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PRIOR = 10.0  # labels, half of them blocked, that every template starts with
REJECTED = 0.8
ALIKE = 2.0  # standard errors within which a branch is like its siblings


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule, ruling`` of the longest rule over the URL, or null."""
    found = F.lit(None).cast("struct<rule:string,ruling:string>")
    for suffix, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(suffix + prefix).alias("rule"), F.lit(verdict).alias("ruling"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row ``page_id, host, path, rule, verdict, template, purity``.

    A null URL or one without ``://`` has an empty host and path.  URLs under a
    rule get its verdict.  Others are blocked when the smoothed blocked share of
    their template is at least REJECTED, and allowed if not, as are those of
    templates without labels.  Repeated rows repeat, null ids stay, and other
    columns are not read.  An empty table gives no rows.
    """
    url = F.col(url_col).cast("string")
    judged = pages.select(F.col(id_col).alias("page_id"), host(url).alias("host"), path(url).alias("path"))
    judged = judged.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    # The tree's first branch, and all below it with digits and long words as wildcards.
    segments = F.split(F.regexp_replace("path", r"/+$|\.\w{1,5}$", ""), "/")
    below = F.array_join(F.slice(segments, 3, 64), "/")
    shape = F.regexp_replace(F.regexp_replace(below, r"[^/]*\d[^/]*", "*"), r"[^/]{24,}", "*")
    first = F.regexp_replace(F.coalesce(F.get(segments, F.lit(1)), F.lit("")), r"^.*\d.*$", "*")
    judged = judged.withColumn("branch", first).withColumn("shape", shape)

    blocked = F.sum(F.when(F.col("ruled.ruling") == "block", 1).otherwise(0))
    leaves = written(judged.groupBy("host", "branch", "shape")
                     .agg(F.count("ruled.ruling").alias("labelled"), blocked.alias("blocked")), "url_templates")

    # Branches with the same shape below are alike if their blocked shares are within the error of both.
    siblings = Window.partitionBy("host", "shape")
    others = F.sum("labelled").over(siblings) - F.col("labelled")
    share = F.sum("blocked").over(siblings) / F.sum("labelled").over(siblings)
    own = F.col("blocked") / F.col("labelled")
    rest = (F.sum("blocked").over(siblings) - F.col("blocked")) / others
    error = F.sqrt((share * (1 - share) + 0.25 / (F.col("labelled") + others)) * (1 / F.col("labelled") + 1 / others))
    alike = F.when((F.col("labelled") > 0) & (others > 0), F.abs(own - rest) <= ALIKE * error).otherwise(False)
    merged = leaves.withColumn("merged", F.when(alike, "*").otherwise(F.col("branch")))
    template = Window.partitionBy("host", "merged", "shape")
    purity = (F.sum("blocked").over(template) + PRIOR / 2) / (F.sum("labelled").over(template) + PRIOR)
    templates = merged.select(
        "host", "branch", "shape", F.concat_ws("/", F.lit(""), "merged", F.nullif("shape", F.lit(""))).alias("template"),
        purity.alias("purity"))

    verdict = F.coalesce("ruled.ruling", F.when(F.col("purity") >= REJECTED, "block").otherwise("allow"))
    return (judged.join(written(templates, "judged_templates"), ["host", "branch", "shape"], "left")
            .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"), verdict.alias("verdict"), "template", "purity"))


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all pages' URLs."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
