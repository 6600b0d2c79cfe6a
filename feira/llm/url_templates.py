"""URL filter: host rules first, then a tree of path templates judged by labelled purity.

Every host gets a tree of path templates.  Level by level, a segment stays
literal if it carries a good share of its branch; all other segments of that
branch become one wildcard.  Labelled URLs are counted on the leaves; sibling
leaves whose label rates do not differ significantly are merged.  A template's
purity is its share of wanted URLs, smoothed towards the same template over all
hosts and that towards the share over everything; impure templates are rejected.

Only DataFrame functions run on rows.  All statistics are sums of a table with
one row per distinct (host, path), so repeated URLs and large hosts are
pre-aggregated before any shuffle by host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..checkpoints import ensure_checkpoint_dir
from .texts import ascii_lower

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    HostRule(ALLOW, "com", "/"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"),
    HostRule(BLOCK, "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """Struct (text, verdict) of the longest rule that fits, else NULL."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<text:string,verdict:string>")


def path_templates(paths: DataFrame, depth: int, min_share: float, min_urls: int) -> DataFrame:
    """Add ``template`` to a table with one row per distinct host and path and its count ``n``.

    A segment stays literal if it holds ``min_share`` of the URLs of its branch
    and at least ``min_urls`` of them.  What lies below ``depth`` segments is one
    trailing wildcard.
    """
    tree = paths.withColumn("segments", F.split(F.regexp_replace("path", "^/|/$", ""), "/")).withColumn(
        "template", F.lit("")
    )
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        tree = tree.withColumn("segment", segment)
        nodes = tree.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n_segment")
        )
        branches = nodes.groupBy("host", "template").agg(F.sum("n_segment").alias("n_branch"))
        literals = (
            nodes.where(F.col("n_segment") >= min_urls)
            .join(branches, ["host", "template"])
            .where(F.col("n_segment") >= min_share * F.col("n_branch"))
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        step = F.when(F.col("segment").isNull(), "").when(
            F.col("literal"), F.concat(F.lit("/"), "segment")
        ).otherwise("/*")
        tree = (
            tree.join(literals, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step))
            .drop("literal", "segment")
            .checkpoint()
        )
    deeper = F.when(F.size("segments") > depth, "/**").otherwise("")
    return tree.withColumn("template", F.concat("template", deeper)).drop("segments")


def template_purity(templates: DataFrame, smoothing: float, z: float) -> DataFrame:
    """Smoothed share of wanted URLs per host and template.

    ``templates`` has a row per host and template with the counts ``good`` and
    ``bad`` of labelled URLs.  Siblings (templates with the same parent) are merged
    if their rate lies within ``z`` standard errors of their parent's.
    """
    counts = templates.withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
    parents = counts.groupBy("host", "parent").agg(F.sum("good").alias("good_all"), F.sum("bad").alias("bad_all"))
    shapes = counts.groupBy("template").agg(F.sum("good").alias("good_shape"), F.sum("bad").alias("bad_shape"))
    total = counts.agg(F.sum("good").alias("good_total"), F.sum("bad").alias("bad_total"))

    n, n_all = F.col("good") + F.col("bad"), F.col("good_all") + F.col("bad_all")
    rate_all = F.col("good_all") / F.greatest(n_all, F.lit(1))
    error = F.sqrt(rate_all * (1 - rate_all) / F.greatest(n, F.lit(1)))
    alike = (n == 0) | (F.abs(F.col("good") / F.greatest(n, F.lit(1)) - rate_all) <= z * error)
    overall = (F.coalesce("good_total", F.lit(0)) + 1) / (F.coalesce(F.col("good_total") + F.col("bad_total"), F.lit(0)) + 2)
    shape = (F.col("good_shape") + smoothing * F.col("overall")) / (F.col("good_shape") + F.col("bad_shape") + smoothing)
    good = F.when(F.col("alike"), F.col("good_all")).otherwise(F.col("good"))
    bad = F.when(F.col("alike"), F.col("bad_all")).otherwise(F.col("bad"))
    return (
        counts.join(parents, ["host", "parent"])
        .join(shapes, "template")
        .join(F.broadcast(total))  # one row
        .withColumns({"alike": alike, "overall": overall})
        .withColumn("purity", (good + smoothing * shape) / (good + bad + smoothing))
        .select("host", "template", "purity")
    )


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[HostRule] = DEFAULT_RULES,
    wanted: str | None = None,
    depth: int = 4,
    min_share: float = 0.05,
    min_urls: int = 5,
    smoothing: float = 10.0,
    z: float = 2.0,
    min_purity: float = 0.25,
) -> DataFrame:
    """Add host, path, rule, template, purity and verdict to every row of ``pages``.

    ``wanted`` names a boolean column that labels URLs (NULL: unlabelled); without
    it, the rules' own verdicts are the labels.  A rule decides the URLs that it
    fits; the templates decide the rest.  Columns of ``pages`` with the result's
    names are replaced.  NULL and malformed URLs have an empty host and path and
    are judged by the template that they share.  Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = split_url(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        "__rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    good = F.col(wanted) if wanted else F.col("__rule.verdict") == ALLOW
    paths = judged.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(~good).alias("bad")
    )
    leaves = path_templates(paths, depth, min_share, min_urls)
    purity = template_purity(
        leaves.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), smoothing, z
    )
    found = leaves.select("host", "path", "template").join(purity, ["host", "template"])
    verdict = F.coalesce("__rule.verdict", F.when(F.col("purity") >= min_purity, ALLOW).otherwise(BLOCK))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "template", "purity", "verdict")]
    return judged.drop("template", "purity").join(found, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("__rule.text").alias("rule"), verdict.alias("verdict"), "template", "purity"
    )

