"""Judges URLs by rules and, where none fits, by the templates of their paths.

Pages that a rule fits are labelled examples. Every host gets a tree of path
segments. Where a node has many rare children (numbers, names, dates), these
become one wildcard, so that the paths of a host turn into a few templates.
Sibling templates whose labelled pages are blocked about equally often are
merged. A template is rejected if nearly all of its labelled pages are blocked;
the share is smoothed, so a few pages do not condemn a template, and one without
labelled pages is never rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmesh import storage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MANY_CHILDREN = 10
RARE_PAGES = 5
DEEPEST = 8
LEAST_LABELLED = 5
SMOOTHING = 2.0
REJECTED_PURITY = 0.9


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (
        F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")),
        F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")),
    )


def path_templates(paths: DataFrame) -> DataFrame:
    """``host, path, parent, template`` for distinct ``host, path, pages``.

    Works down the tree level by level. Segments after the first ``DEEPEST`` ones
    are taken together as one more.
    """
    tree = paths.select("host", "path", "pages", F.split(F.ltrim(F.col("path"), F.lit("/")), "/", DEEPEST + 1).alias("segments"))
    tree = storage.materialize(tree.withColumns({"parent": F.lit(""), "template": F.lit("")}), "url-tree")
    depth = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        here = F.get("segments", F.lit(level))
        node = tree.withColumn("segment", here)
        children = node.where(here.isNotNull()).groupBy("host", "template", "segment").agg(F.sum("pages").alias("passing"))
        nodes = children.groupBy("host", "template").agg(F.count(F.lit(1)).alias("children"))
        rare = (
            children.where(F.col("passing") < RARE_PAGES)
            .join(nodes.where(F.col("children") >= MANY_CHILDREN), ["host", "template"])
            .select("host", "template", "segment", F.lit("*").alias("wildcard"))
        )
        named = node.join(rare, ["host", "template", "segment"], "left")
        longer = F.concat("template", F.lit("/"), F.coalesce("wildcard", "segment"))
        tree = storage.materialize(
            named.select(
                "host", "path", "pages", "segments",
                F.when(here.isNull(), F.col("parent")).otherwise(F.col("template")).alias("parent"),
                F.when(here.isNull(), F.col("template")).otherwise(longer).alias("template"),
            ),
            "url-tree",
        )
    return tree.select("host", "path", "parent", "template")


def template_purity(templates: DataFrame) -> DataFrame:
    """``host, template, purity`` from ``host, parent, template, labelled, blocked``.

    A template joins its siblings if its blocked share does not differ from that
    of all siblings by more than two standard errors. Templates with fewer than
    ``LEAST_LABELLED`` labelled pages stay alone: nothing says what they are like.
    """
    enough = F.col("labelled") >= LEAST_LABELLED
    siblings = templates.where(enough).groupBy("host", "parent").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all")
    error = F.sqrt(share * (1 - share) / F.col("labelled"))
    alike = enough & (F.abs(F.col("blocked") / F.nullif("labelled", F.lit(0)) - share) <= 2 * error)
    judged = templates.join(siblings, ["host", "parent"], "left").withColumn("alike", F.coalesce(alike, F.lit(False)))
    merged = judged.where("alike").groupBy("host", "parent").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    counts = judged.join(merged, ["host", "parent"], "left")
    n, b = (F.when(F.col("alike"), F.col(m)).otherwise(F.col(c)) for m, c in (("n", "labelled"), ("b", "blocked")))
    return counts.select("host", "template", ((b + SMOOTHING / 2) / (n + SMOOTHING)).alias("purity"))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every page.

    Of the rules that fit, the longest decides; ``rule`` is null if none does, and
    the page's template decides. A null url or one without ``://`` has an empty
    host and path and is allowed unless its template is rejected. Repeated rows
    are returned as often as they come; an empty table gives an empty result;
    other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = parsed.withColumns({"rule": rule, "ruled": verdict})
    paths = storage.materialize(
        ruled.groupBy("host", "path").agg(
            F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")
        ),
        "url-paths",
    )
    known = paths.join(path_templates(paths), ["host", "path"])
    counts = known.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    judged = known.select("host", "path", "template").join(template_purity(counts), ["host", "template"])
    learned = F.when(F.col("purity") >= REJECTED_PURITY, "block").otherwise("allow")
    return ruled.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity"
    )
