"""URL filtering by rules and by learned path templates.

Pages that a rule judges are the labels.  Their paths form a tree of templates
per host: segments that vary are wildcards, and branches whose labels do not
differ from those of their siblings are merged.  A page without a rule gets
the verdict of its template, by the smoothed share of blocked pages in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty when there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` (``host/path`` prefix, verdict) that fits, as
    struct (length, rule, verdict), or null.  A rule fits its host and all
    subdomains when the path starts with the rule's path."""
    fitting = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _segments(path: Column, depth: int) -> Column:
    """Path segments with runs of digits as ``#``; those beyond ``depth`` are
    one last segment."""
    shapes = F.transform(F.filter(F.split(path, "/", -1), lambda s: s != ""),
                         lambda s: F.regexp_replace(s, "[0-9]+", "#"))
    return F.when(F.size(shapes) <= depth, shapes).otherwise(
        F.concat(F.slice(shapes, 1, depth), F.array(F.lit("**"))))


def path_templates(labelled: DataFrame, depth: int = 4, max_children: int = 50,
                   same_z: float = 2.0) -> DataFrame:
    """``labelled`` (host, segments, n, n_labelled, n_blocked) with
    ``template``, the generalised segments.

    Level by level, a segment becomes ``*`` when its parent has more than
    ``max_children`` different ones, or when its share of blocked pages lies
    within ``same_z`` standard errors of all its siblings' share.
    """
    tree = labelled.withColumn("template", F.array().cast("array<string>"))
    for level in range(depth + 1):
        # Both windows use the partitioning by parent: one shuffle per level.
        parent = Window.partitionBy("host", "template")
        node = Window.partitionBy("host", "template", "branch")
        order = F.dense_rank().over(parent.orderBy("branch"))
        seen = tree.withColumn("branch", F.get("segments", F.lit(level))).withColumn("order", order).select(
            "*",
            *(F.sum(F.when(F.col("branch").isNotNull(), F.col(c))).over(parent).alias(f"all_{c}")
              for c in ("n_labelled", "n_blocked")),
            *(F.sum(c).over(node).alias(f"own_{c}") for c in ("n_labelled", "n_blocked")),
            (F.max("order").over(parent) - F.max(F.col("branch").isNull().cast("int")).over(parent)).alias("children"),
        )
        share = F.try_divide("all_n_blocked", "all_n_labelled")
        error = F.sqrt(F.try_divide(share * (1 - share), F.col("own_n_labelled")))
        alike = F.abs(F.try_divide("own_n_blocked", "own_n_labelled") - share) <= same_z * error
        merged = (F.col("children") > max_children) | ((F.col("children") > 1) & F.coalesce(alike, F.lit(False)))
        step = F.when(merged, F.lit("*")).otherwise(F.col("branch"))
        tree = seen.select(
            *labelled.columns,
            F.when(F.col("branch").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.array(step))).alias("template"))
    return tree


def judge_urls(pages: DataFrame, rules: list[Rule], depth: int = 4, prior_weight: float = 5.0) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url; others ignored).

    Returns (page_id, host, path, rule, verdict, purity).  ``rule`` is the
    longest fitting one, or null; then the template decides: the url is
    blocked when ``purity``, the share of blocked pages among its template's
    labelled ones, is at least 0.5.  Shares are smoothed with ``prior_weight``
    pages of the same path shape on all hosts, and those in turn with all
    labelled pages.  Null urls and urls without ``://`` have an empty host and
    path and are judged like any other.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parsed.select("*", matched_rule(F.col("host"), F.col("path"), rules).alias("hit"),
                           _segments(F.col("path"), depth).alias("segments"))
    counts = judged.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"), F.count("hit").alias("n_labelled"),
        F.count_if(F.col("hit.verdict") == "block").alias("n_blocked"))
    counts = counts.checkpoint()  # one row per host and path shape, read four times below
    tree = path_templates(counts, depth)

    smooth = lambda blocked, labelled, prior: (blocked + prior_weight * prior) / (labelled + prior_weight)
    overall = counts.agg(smooth(F.sum("n_blocked"), F.sum("n_labelled"), F.lit(0.0))).scalar()
    shapes = counts.groupBy("segments").agg(
        smooth(F.sum("n_blocked"), F.sum("n_labelled"), F.coalesce(overall, F.lit(0.0))).alias("prior"))
    templates = tree.groupBy("host", "template").agg(
        F.sum("n_blocked").alias("blocked"), F.sum("n_labelled").alias("labelled"))
    purity = (
        tree.join(templates, ["host", "template"]).join(shapes, "segments")
        .select("host", "segments", smooth(F.col("blocked"), F.col("labelled"), F.col("prior")).alias("purity"))
    )
    return judged.join(purity, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(F.col("purity") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("hit").isNull(), F.col("purity")).alias("purity"))
