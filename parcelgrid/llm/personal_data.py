"""Personal data in texts: pattern rules, and boosted trees that judge looser candidates.

Everything runs as DataFrame expressions within a document's own row, so no
text is shuffled and a document of any length stays whole.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")

# The rules for certain personal data.  Possessive repeats and the looks back
# change no match; they keep long runs of letters or digits from being tried
# again from each of their characters.
LOCAL = "[A-Za-z0-9._%+-]"
RULES = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a rule to be tried at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Generators of candidates that the rules above leave out: addresses written
# to fool harvesters, defanged network addresses, cards with unusual
# separators and national phone numbers.
DOT = r"(?:\.|\x20?[\[(](?:dot|\.)[\])]\x20?|\x20dot\x20)"
CANDIDATES = {
    "email": rf"(?<!{LOCAL}){LOCAL}++\x20?(?:[\[(]at[\])]|\x20at\x20|at\x20)\x20?[A-Za-z0-9-]{{1,63}}+(?:{DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[\[(](?:dot|\.)[\])][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[._/\x20-]{1,3}[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3,5}\)?[\x20/.-]{0,2}[0-9]{3}[\x20.-]?[0-9]{2,5}(?![0-9A-Za-z])",
}
CANDIDATE_HINTS = {"email": r"(?i)[\[(]at[\])]|\x20at\x20", "ip": r"[0-9][\[(]", "card": r"[0-9]{4}[._/\x20-]", "phone": r"[0-9]{3}"}
# Words before a number or address that speak for or against personal data.
CUES = r"(?i)(?:mail|contact|write to|tel|phone|call|mobile|fax|cell|card|visa|credit|ip|host|address)[a-z]{0,6}[^a-z0-9]{0,4}$"
DECOYS = r"(?i)(?:order|invoice|version|isbn|serial|part|ref|item|build|look|page|total)[a-z]{0,6}[^a-z0-9]{0,4}$"
# Share of right candidates that the calibrated threshold must reach.
PRECISION = 0.98


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_sum(number: Column) -> Column:
    """Sum of digits with every second one from the right doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.when(F.length(number) > 0, F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add)).otherwise(1)


def is_valid(kind: str, found: Column) -> Column:
    number = digits(found)
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(number).between(13, 19), luhn_sum(number) % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All matches, left to right: ``kind`` as its place in KINDS, ``start``, ``end``, ``found``.

    The lengths of what lies between the matches, and of the matches, add up
    to their places in code points.
    """
    empty = F.lit([]).cast("array<struct<kind:int,start:int,end:int,found:string>>")
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, pair: Column) -> Column:
        start = state["place"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("found"))
        return F.struct(end.alias("place"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("place"), empty.alias("spans"))
    spans = F.aggregate(pairs, first, step, lambda state: F.filter(state["spans"], lambda s: s["found"].isNotNull()))
    return F.when(text.rlike(hint), spans).otherwise(empty)


def rule_spans(text: Column) -> Column:
    """Spans that the rules find, by kind, then start."""

    def valid(kind: str) -> Column:
        return F.filter(matches(text, kind, RULES[kind], HINTS[kind]), lambda span: is_valid(kind, span["found"]))

    return F.concat(*map(valid, KINDS))


def candidate_spans(text: Column) -> Column:
    return F.concat(*[matches(text, k, CANDIDATES[k], CANDIDATE_HINTS[k]) for k in KINDS])


def features(text: Column, span: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    found, number = span["found"], digits(span["found"])
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    parts = [
        span["kind"],
        F.length(number),
        F.length(found) - F.length(number),
        found.rlike(r"[\[(](?:at|dot|\.)[\])]"),
        found.rlike(r"\x20dot\x20"),
        found.rlike(r"^[(0]"),
        found.rlike(r"[\x20/.-]"),
        F.when(F.length(number).between(13, 19), luhn_sum(number) % 10 == 0).otherwise(False),
        F.regexp_replace(found, r"[\[(](?:dot|\.)[\])]", ".").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        before.rlike(CUES),
        before.rlike(DECOYS),
        before.rlike(r"[=\"'#$/_-]\x20?$"),
        after.rlike("[A-Za-z0-9%/_]"),
    ]
    return [part.cast("double") for part in parts]


def examples(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Made-up sentences, each with one candidate, and whether that is personal data.

    Half hold invented addresses and numbers after a fitting word; half hold
    order numbers, versions and the like, or numbers that fail their checks.
    """
    n = F.col("id")
    draw = lambda name, size: F.lpad(F.pmod(F.xxhash64(n, F.lit(name)), F.lit(10**size)).cast("string"), size, "0")
    pick = lambda name, *options: F.element_at(F.array(*[F.lit(o) if isinstance(o, str) else o for o in options]), (F.pmod(F.xxhash64(n, F.lit(name)), F.lit(len(options))) + 1).cast("int"))
    good, kind = F.pmod(F.xxhash64(n, F.lit("good")), F.lit(2)) == 1, n % 4
    byte = lambda name: F.pmod(F.xxhash64(n, F.lit(name)), F.lit(256)).cast("string")
    stem = F.concat(F.lit("4"), draw("card", 14))
    check = (10 - luhn_sum(F.concat(stem, F.lit("0"))) % 10 + F.when(good, 0).otherwise(F.pmod(F.xxhash64(n, F.lit("off")), F.lit(9)) + 1)) % 10
    card = F.regexp_replace(F.concat(stem, check.cast("int").cast("string")), "([0-9]{4})(?=[0-9])", F.concat(F.lit("$1"), pick("split", ".", "_", " / ", "--")))
    at, dot = pick("at", " (at) ", "[at]", " at "), pick("dot", " (dot) ", "[dot]", " dot ")
    made = (
        F.when(kind == 0, F.when(good, F.concat(pick("name", "jane", "j.doe", F.concat(F.lit("user"), draw("user", 2))), at, F.lit("mail"), dot, F.lit("example"))).otherwise(F.lit("them at example.com")))
        .when(kind == 1, F.concat_ws("[.]", byte("a"), byte("b"), byte("c"), F.when(good, byte("d")).otherwise(F.lit("999"))))
        .when(kind == 2, card)
        .otherwise(F.concat(pick("zone", "0", "(0", "0"), draw("zone", 3), F.when(pick("zone", "0", "(0", "0") == "(0", F.lit(") ")).otherwise(pick("gap", " ", "/", "-")), draw("line", 7)))
    )
    cue = F.when(good, pick("cue", "mail", "contact:", "tel", "phone", "call", "card", "ip address", "and", "of the")).otherwise(pick("cue", "order", "invoice no.", "version", "serial", "part", "look", "and", "of the"))
    text = F.concat(F.lit("some words "), cue, F.lit(" "), made, F.lit(" and more"))
    return spark.range(rows).select(text.alias("text"), good.cast("double").alias("label"), (n % 5 == 0).alias("held"))


def tree_expression(lines: list[str], inputs: list[Column]) -> Column:
    """One tree of a fitted model's printed form, as nested conditions."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    low = tree_expression(lines, inputs)
    lines.pop(0)
    return F.when(inputs[int(feature)] <= float(threshold), low).otherwise(tree_expression(lines, inputs))


class CandidateModel:
    """Boosted trees over candidate features, with a threshold for each kind."""

    def __init__(self, spark: SparkSession):
        table = examples(spark).withColumn("span", F.explode(candidate_spans(F.col("text"))))
        inputs = features(F.col("text"), F.col("span"))
        names = [f"f{i}" for i in range(len(inputs))]
        table = table.select("label", "held", *[c.alias(n) for c, n in zip(inputs, names)]).coalesce(1).cache()
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table)
        fitted = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(vectors.where("NOT held"))
        self.trees = [
            (float(weight), body.strip("\n").split("\n"))
            for weight, body in re.findall(r"Tree \d+ \(weight (\S+)\):\n(.*?)(?=\n  Tree |\Z)", fitted.toDebugString, re.S)
        ]
        held = table.where("held").select("label", F.col("f0").cast("int").alias("kind"), self.score([F.col(n) for n in names]).alias("score"))
        ranked = held.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
        table.unpersist()
        self.thresholds = [float("inf")] * len(KINDS)
        right, count = [0] * len(KINDS), [0] * len(KINDS)
        for kind, score, hits, rows in ranked:
            right[kind], count[kind] = right[kind] + hits, count[kind] + rows
            if right[kind] >= PRECISION * count[kind]:
                self.thresholds[kind] = score

    def score(self, inputs: list[Column]) -> Column:
        return reduce(Column.__add__, [F.lit(w) * tree_expression(list(lines), inputs) for w, lines in self.trees])


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def with_personal_data(docs: DataFrame, model: CandidateModel, text_column: str = "text", prefix: str = "pii_") -> DataFrame:
    """``docs`` with two more columns: ``<prefix>base`` and ``<prefix>spans``.

    Both are arrays of (kind, start, end, found), by kind, then start: what
    the rules find, and that with the candidates that the model accepts.
    Places count code points; ends are exclusive.  An added span never
    overlaps one of the rules, nor a better-rated or earlier added one.
    A null text counts as empty; all other columns pass through.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    base, loose, added = F.col(f"{prefix}base"), F.col(f"{prefix}loose"), F.col(f"{prefix}added")
    docs = docs.withColumn(f"{prefix}base", rule_spans(text))
    docs = docs.withColumn(f"{prefix}loose", F.filter(candidate_spans(text), lambda c: ~F.exists(base, lambda b: overlaps(b, c))))
    rated = F.transform(loose, lambda c: F.struct(model.score(features(text, c)).alias("score"), (-c["start"]).alias("early"), c.alias("span")))
    docs = docs.withColumn(f"{prefix}added", F.when(F.size(loose) > 0, F.filter(rated, lambda r: r["score"] >= F.array(*map(F.lit, model.thresholds))[r["span"]["kind"]])))
    better = lambda r: F.exists(added, lambda o: overlaps(o["span"], r["span"]) & (o > r))
    kept = F.transform(F.filter(added, lambda r: ~better(r)), lambda r: r["span"])
    spans = F.when(F.size(added) > 0, F.array_sort(F.concat(base, kept))).otherwise(base)
    return docs.withColumn(f"{prefix}spans", spans).drop(f"{prefix}loose", f"{prefix}added")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give one mark."""
    text = F.coalesce(text, F.lit(""))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["place"]
        gap = F.substring(text, state["place"] + 1, F.greatest(span["start"] - state["place"], F.lit(0)))
        parts = F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, labels[span["kind"]])))
        return F.struct(F.greatest(state["place"], span["end"]).alias("place"), parts.alias("parts"))

    first = F.struct(F.lit(0).alias("place"), F.lit([]).cast("array<string>").alias("parts"))
    joined = F.aggregate(ordered, first, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["place"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, CandidateModel(spark))
    count = lambda kind: F.size(F.filter("pii_base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(span_list(F.col("pii_base")).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("pii_spans")).alias("spans"),
    )
