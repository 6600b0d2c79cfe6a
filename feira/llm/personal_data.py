"""Personal data: generators propose spans, boosted trees judge them, thresholds select redactions.

Two kinds of spans come out.  *Checked* spans match a strict format and pass its
check (address parts up to 255, the Luhn sum of card numbers, digit counts) and
are always kept.  Wider generators propose more candidates, which may overlap:
national phone numbers, disguised e-mail addresses, grouped card numbers,
credentials.  Gradient-boosted trees score those by format and by the words
before them; each kind has its own threshold, calibrated for precision on
examples that the trees have not seen.

The trees are fitted on examples composed from the public formats below, because
corpora carry no span labels, and are then applied as one SQL expression.  So
rows see DataFrame functions only, and no step needs a shuffle.

Offsets count code points, from 0, with exclusive ends.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

#: Strict formats.  Possessive quantifiers keep the time linear on long runs of digits or letters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Wide formats, each proposing candidates of a kind.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)+",
    "card": r"(?<![0-9-])[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9-])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z.-])",
    "secret": r"(?i)(?<![a-z])(?:token|secret|password|passwd|api[_-]?key)[\"']? ?[:=] ?[\"']?[A-Za-z0-9+/_-]{12,}+",
}

#: What a text must contain somewhere before the patterns of a kind are tried on it.
_SIGNS = {
    ("strict", "email"): lambda text: text.contains("@"),
    ("strict", "phone"): lambda text: text.contains("+"),
    ("wide", "email"): lambda text: text.rlike(r"[\[(](?:at|AT)[\])]"),
    ("wide", "secret"): lambda text: text.rlike("[:=] ?[\"']?[A-Za-z0-9+/_-]{12}"),
}


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


#: Examples to learn from: a text with # for any digit and ~ for any of a-f0-9, and whether it is personal data.
EXAMPLES = (
    ("call me at ###-###-####", True),
    ("phone (###) ###-####", True),
    ("tel: ## ### ####", True),
    ("mobile ### #### ####", True),
    ("fax (##) ####-####", True),
    ("range ###-###-###", False),
    ("item no. ## ### ###", False),
    ("total ### ### ###", False),
    ("isbn ###-####-###", False),
    ("version ##.###.###", False),
    ("on ##.###.####", False),
    ("sum ## #### ####", False),
    ("write to user#.name [at] mail#.example [dot] com", True),
    ("contact name##(at)example#.org", True),
    ("meet me (at) noon (dot) sharp", False),
    ("pay with card #### #### #### ####", True),
    ("visa ####-####-####-####", True),
    ("card number #### ###### #####", True),
    ("serial ####-####-####-####", False),
    ("part #### #### ####", False),
    ("values #### #### #### ####", False),
    ('token = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"', True),
    ("api_key: ~~~~~~~~~~~~~~~~~~~~~~~~", True),
    ("password=~~~~##~~~~##~~", True),
    ("secret: nothing-to-see-here", False),
    ("token = placeholder_value", False),
)

#: Words before a candidate that speak for or against it.
CUES_FOR = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|write|mail|card|visa|mastercard|credit|pay)\b"
CUES_AGAINST = r"(?i)\b(?:version|serial|isbn|issn|item|part|order|range|total|sum|values?|page|on|no)\b"

FEATURES = ("length", "digits", "groups", "hex_run", "brackets", "dots", "cue_for", "cue_against", "kind")

_SPAN = "array<struct<kind:string,start:int,stop:int,value:string>>"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: str, width: str) -> Column:
    """Leftmost non-overlapping matches of a kind's strict or wide format, as spans in order of start."""
    pattern = {"strict": STRICT, "wide": WIDE}[width][kind]
    possible = _SIGNS.get((width, kind), _has_digit)(text)

    def placed(values: Column) -> Column:
        # The pieces between the matches give the offsets.
        gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        folded = F.aggregate(
            F.arrays_zip(gaps.alias("gap"), values.alias("value")),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
            lambda acc, x: F.when(x["value"].isNull(), acc).otherwise(
                F.struct(
                    (acc["at"] + x["gap"] + F.length(x["value"])).alias("at"),
                    F.array_append(
                        acc["spans"],
                        F.struct(
                            F.lit(kind).alias("kind"),
                            (acc["at"] + x["gap"]).alias("start"),
                            (acc["at"] + x["gap"] + F.length(x["value"])).alias("stop"),
                            x["value"].alias("value"),
                        ),
                    ).cast(_SPAN).alias("spans"),
                )
            ),
        )
        return F.when(F.size(values) > 0, folded["spans"]).otherwise(F.array().cast(_SPAN))

    values = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return _with(F.coalesce(values, F.array().cast("array<string>")), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(span: Column, kind: str) -> Column:
    """The check of a strict format."""
    if kind == "ip":  # at most 255, whatever zeros lead
        return span["value"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(span["value"])).between(16, 19) & F.call_function("luhn_check", _digits(span["value"]))
    if kind == "phone":
        return F.length(_digits(span["value"])).between(8, 15)
    return F.lit(True)


def checked_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans of its strict format that pass the check."""

    def passing(kind: str) -> Column:
        return F.filter(_matches(text, kind, "strict"), lambda s: _passes(s, kind))

    return {kind: passing(kind) for kind in STRICT}


def _features(text: Column, span: Column) -> dict[str, Column]:
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    kind = F.array_position(F.lit(list(KINDS)), span["kind"])
    columns = (
        F.length(value),
        F.length(_digits(value)),
        F.size(F.split(value, "[^0-9A-Za-z]+")),
        F.length(F.regexp_extract(value, "[a-f0-9]{8,}+[\"']?$", 0)),
        F.length(F.regexp_replace(value, r"[^\[\]()]", "")),
        F.length(F.regexp_replace(value, r"[^.]", "")),
        before.rlike(CUES_FOR).cast("int"),
        before.rlike(CUES_AGAINST).cast("int"),
        kind,
    )
    return {name: column.cast("double") for name, column in zip(FEATURES, columns)}


def _wide_spans(text: Column) -> Column:
    return F.concat(*[_matches(text, kind, "wide") for kind in WIDE])


@dataclass(frozen=True)
class SpanModel:
    """Weighted boosted trees over the features, and the least accepted score per kind."""

    trees: list[tuple[float, object]]
    thresholds: Mapping[str, float]

    def accepts(self, text: Column, span: Column) -> Column:
        features = F.struct(*[c.alias(n) for n, c in _features(text, span).items()])
        least = F.coalesce(*[F.when(span["kind"] == k, t) for k, t in self.thresholds.items()], F.lit(2.0))
        return _with(features, lambda f: _score(self.trees, f)) >= least


def _parse_trees(text: str) -> list[tuple[float, object]]:
    """Weights and nodes of the trees in Spark's description of a fitted ensemble."""
    trees: list[tuple[float, object]] = []
    lines = [x.strip() for x in text.splitlines() if x.strip()]

    def node(i: int) -> tuple[object, int]:
        if m := re.match(r"Predict: (\S+)", lines[i]):
            return float(m[1]), i + 1
        m = re.match(r"If \(feature (\d+) <= (\S+)\)", lines[i])
        left, i = node(i + 1)
        right, i = node(i + 1)  # skips the line of "Else"
        return (FEATURES[int(m[1])], float(m[2]), left, right), i

    i = 0
    while i < len(lines):
        if m := re.match(r"Tree \d+ \(weight (\S+)\):", lines[i]):
            tree, i = node(i + 1)
            trees.append((float(m[1]), tree))
        else:
            i += 1
    return trees


def _score(trees: list[tuple[float, object]], features: Column) -> Column:
    def value(node: object) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        name, threshold, left, right = node
        return F.when(features[name] <= threshold, value(left)).otherwise(value(right))

    margin = sum((F.lit(weight) * value(tree) for weight, tree in trees), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def labelled_examples(spark: SparkSession, rows: int) -> DataFrame:
    """Texts composed from ``EXAMPLES`` with digits filled in; their spans are (not) personal data."""
    templates = F.lit([t for t, _ in EXAMPLES])
    labels = F.lit([int(personal) for _, personal in EXAMPLES])
    which = (F.col("id") % len(EXAMPLES)).cast("int")
    filled = F.array_join(
        F.transform(
            F.split(templates[which], ""),
            lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string"))
            .when(c == "~", F.substring(F.lit("0123456789abcdef"), F.pmod(F.xxhash64("id", i), F.lit(16)).cast("int") + 1, F.lit(1)))
            .otherwise(c),
        ),
        "",
    )
    return spark.range(0, rows, 1, 2).select("id", filled.alias("text"), labels[which].cast("double").alias("label"))


@lru_cache(maxsize=4)
def fit_span_model(rows: int = 2600, trees: int = 12, depth: int = 4, precision: float = 0.95) -> SpanModel:
    """Fit the trees on composed examples, and per kind the lowest threshold that reaches ``precision``.

    A quarter of the examples is held out for the thresholds.  A kind that no
    threshold brings to that precision accepts nothing beyond its checked spans.
    """
    spark = SparkSession.active()
    text = F.col("text")
    spans = labelled_examples(spark, rows).select("id", "text", "label", F.explode(_wide_spans(text)).alias("span"))
    table = spans.select(
        "label", F.col("span.kind").alias("of"), F.pmod(F.xxhash64("id"), F.lit(4)).alias("fold"),
        *[c.alias(n) for n, c in _features(text, F.col("span")).items()],
    )
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(table.where("fold > 0"))
    ensemble = _parse_trees(model.toDebugString)
    score = _score(ensemble, F.struct(*FEATURES))
    held_out = (
        table.where("fold = 0")
        .groupBy("of", F.floor(score * 50).alias("step"))  # at most 51 rows a kind
        .agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    table.unpersist()
    thresholds = {}
    for kind in WIDE:
        good = n = 0
        for row in sorted((r for r in held_out if r["of"] == kind), key=lambda r: -r["step"]):
            good, n = good + row["good"], n + row["n"]
            if good >= precision * n:
                thresholds[kind] = row["step"] / 50
    return SpanModel(ensemble, thresholds)


def find_personal_data(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Add ``checked`` (spans of strict formats) and ``spans`` (these and the accepted candidates).

    Both are arrays of (kind, start, stop, value) in order of kind, then start.
    A candidate that overlaps a checked span of its kind is part of it and not
    repeated.  NULL and empty texts have no spans.  Columns of ``docs`` with the
    result's names are replaced; every row, repeated or not, is judged alone.
    """
    model = model or fit_span_model()
    whole = F.coalesce(F.col(text), F.lit(""))

    def more(found: Column) -> Column:
        return F.filter(
            _wide_spans(whole),
            lambda c: model.accepts(whole, c)
            & ~F.exists(found, lambda s: (s["kind"] == c["kind"]) & (s["start"] < c["stop"]) & (c["start"] < s["stop"])),
        )

    def in_order(spans: Column) -> Column:
        keyed = F.transform(
            spans, lambda s: F.struct(F.array_position(F.lit(list(KINDS)), s["kind"]).alias("k"), s["start"].alias("a"), s.alias("s"))
        )
        return F.transform(F.array_sort(keyed), lambda x: x["s"])

    return docs.withColumn("checked", F.concat(*checked_spans(whole).values())).withColumn(
        "spans", in_order(F.concat("checked", more(F.col("checked"))))
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), s["stop"].alias("b"), s["kind"].alias("k"))))
    merged = F.aggregate(
        by_start,
        F.array().cast("array<struct<a:int,b:int,k:string>>"),
        lambda acc, s: F.when(
            (F.size(acc) > 0) & (F.get(acc, F.size(acc) - 1)["b"] > s["a"]),
            F.array_append(
                F.slice(acc, 1, F.size(acc) - 1),
                F.struct(
                    F.get(acc, F.size(acc) - 1)["a"].alias("a"),
                    F.greatest(F.get(acc, F.size(acc) - 1)["b"], s["b"]).alias("b"),
                    F.get(acc, F.size(acc) - 1)["k"].alias("k"),
                ),
            ),
        ).otherwise(F.array_append(acc, s)),
    )

    def pieces(found: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(found, i - 1)["b"], F.lit(0))
            return F.concat(F.substring(text, at + 1, s["a"] - at), F.lit("<"), F.upper(s["k"]), F.lit(">"))

        tail = F.substring(text, F.get(found, F.size(found) - 1)["b"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(found, piece), ""), tail)

    return F.when(F.size(spans) > 0, _with(merged, pieces)).otherwise(text)
