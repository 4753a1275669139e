"""Personal data in texts: fixed forms, and look-alikes chosen by boosted trees.

Loose patterns propose every stretch that might be an e-mail address, an IP
address, a card or a phone number, one candidate per kind, so candidates
overlap. Gradient-boosted trees judge each from its format (digits, groups,
signs) and from the words in front of it. They learn from the fixed forms of
all texts, plain and disguised ("name at host dot com", a phone number without
its plus). Each kind has its own threshold, the lowest at which nearly all
chosen candidates of the texts held out from learning were right. Fixed forms are always kept.
Everything runs as SQL functions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inkwell.llm.boosted import fit_margin
from inkwell.llm.spans import counted, edges, find_spans, joined, listed, of_kind, overlaps, redacted, touches
from inkwell.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone")
# Each match may start only where a run of its characters starts, or right behind the last match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
#: At least 12 digits, each at most one blank or hyphen apart.
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Numbers with signs between them. Inside a run of digits a match may start at a plus, or behind digits that end a word.
LOOSE_NUMBER = (
    r"(?=[0-9+(])(?<![A-Za-z0-9])(?:\+|(?:(?<![0-9][\x20().-]{0,2})|(?<=[A-Za-z][0-9]{1,9}[\x20().-]{1,2}))\(?)"
    r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
)
#: Addresses with the at sign or dots spelled out.
LOOSE_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++"
)
#: Words that announce personal data.
CUES = r"(?i)(mail|contact|write|phone|tel|call|fax|mobile|card|visa|credit|addr|host|server|\bip)\W*$"

PRECISION = 0.98
MARK = "[PERSONAL]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit: every second one from the right counts double."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.cast("int"))),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def base_spans(text: Column) -> Column:
    """Personal data of fixed form, sorted."""

    def size(span: Column) -> Column:
        return F.length(_digits(span["value"]))

    found = (
        find_spans(text, EMAIL),
        F.filter(find_spans(text, IP), lambda s: s["value"].rlike(OCTETS)),
        F.filter(find_spans(text, CARD), lambda s: size(s).between(12, 19) & passes_luhn(_digits(s["value"]))),
        F.filter(find_spans(text, PHONE), lambda s: size(s).between(9, 15)),
    )
    return joined([of_kind(spans, kind, i) for i, (spans, kind) in enumerate(zip(found, KINDS, strict=True))])


def candidates(text: Column) -> Column:
    """Every loose match once for each kind that it may be: the span with its kind's `order`."""

    def proposed(spans: Column, order: int) -> Column:
        return F.transform(spans, lambda s: s.withField("order", F.lit(order)))

    numbers = find_spans(text, LOOSE_NUMBER)
    return F.concat(proposed(find_spans(text, LOOSE_EMAIL), 0), *(proposed(numbers, order) for order in (1, 2, 3)))


def features(value: Column, before: Column, order: Column) -> Column:
    """What the trees see of a candidate: its kind, format and context."""
    digits = _digits(value)

    def count(signs: str) -> Column:
        return F.length(value) - F.length(F.translate(value, signs, ""))

    parts = (
        order,
        F.length(value),
        F.length(digits),
        count(" "),
        count("."),
        count("-"),
        count("()"),
        F.size(F.split(value, "[^0-9]+")),
        F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda g: F.length(g))),
        F.length(F.regexp_extract(value, "^[^0-9]*([0-9]*)", 1)),
        value.rlike(OCTETS).cast("int"),
        (F.length(digits).between(12, 19) & passes_luhn(digits)).cast("int"),
        before.rlike(CUES).cast("int"),
        before.rlike(r"[\w]\W?$").cast("int"),
    )
    return F.array(*(F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts))


@dataclass(frozen=True)
class SpanJudge:
    """Fitted trees with the least margin at which a candidate of each kind is taken."""

    margin: Callable[[Column], Column] | None = None
    thresholds: dict[int, float] = field(default_factory=dict)

    def surplus(self, span: Column) -> Column:
        """How far a candidate's margin lies above its kind's threshold; null where the kind has none."""
        if self.margin is None or not self.thresholds:
            return F.lit(None).cast("double")
        least = F.lit(None).cast("double")
        for order, threshold in self.thresholds.items():
            least = F.when(span["order"] == order, threshold).otherwise(least)
        return self.margin(features(span["value"], span["before"], span["order"])) - least


def labelled_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Candidates of all texts: `order`, `features`, `label` (of fixed form) and `held` (a quarter of the texts, for calibration)."""
    found = docs.select(F.col(text).alias("text")).select(F.xxhash64("text").alias("key"), candidates(F.col("text")).alias("spans"), "text")
    found = found.filter(F.size("spans") > 0).select("key", "spans", base_spans(F.col("text")).alias("base"))
    rows = found.select("key", "base", F.explode("spans").alias("span"))
    known = F.exists("base", lambda b: (b["order"] == F.col("span.order")) & overlaps(F.col("span"), F.array(b)))
    rows = rows.select("key", "span.order", "span.value", "span.before", known.cast("int").alias("label"))
    disguised = F.when(
        F.col("order") == 0, F.replace(F.replace("value", F.lit("@"), F.lit(" at ")), F.lit("."), F.lit(" dot "))
    ).otherwise(F.regexp_replace("value", r"^\+[0-9]{1,3}[\x20.-]?", ""))
    # Card numbers and IP addresses have no disguise that keeps them recognisable.
    forms = F.when(F.expr("label = 1 and order in (0, 3)"), F.array("value", disguised)).otherwise(F.array("value"))
    rows = rows.withColumn("value", F.explode(forms))
    seen = features(F.col("value"), F.col("before"), F.col("order"))
    return rows.select("order", seen.alias("features"), "label", (F.pmod("key", F.lit(4)) == 0).alias("held"))


def learn_judge(samples: DataFrame) -> SpanJudge:
    """Fits the trees to the samples that aren't held out and sets each kind's threshold on those that are.

    Without samples of both labels nothing is ever taken beside the fixed forms.
    """
    samples = samples.checkpoint()
    margin = fit_margin(samples.filter("not held"))
    if margin is None:
        return SpanJudge()
    scored = samples.filter("held").select("order", "label", F.round(margin(F.col("features")), 3).alias("margin"))
    down = Window.partitionBy("order").orderBy(F.desc("margin"))
    steps = scored.groupBy("order", "margin").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n"))
    steps = steps.withColumn("precision", F.sum("right").over(down) / F.sum("n").over(down))
    best = steps.filter(F.col("precision") >= PRECISION).groupBy("order").agg(F.min("margin").alias("least"))
    # Below zero a candidate is likelier none, however few such there are in the sample.
    return SpanJudge(margin, {row["order"]: max(0.0, row["least"] - 0.001) for row in best.collect()})


def scan(docs: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """Adds `base` (personal data of fixed form) and `personal` (that and what the trees add), sorted arrays of spans.

    A null text has none. An added span never overlaps one of fixed form. A
    number that could be of several kinds is of the one whose threshold it
    exceeds most; one inside an added e-mail address is a part of that.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumns({"base": base_spans(body), "loose": candidates(body)})
    rows = rows.withColumn("edges", edges(F.col("base")))
    free = F.filter("loose", lambda s: ~touches(s, F.col("edges")))
    judged = F.transform(free, lambda s: s.withField("surplus", judge.surplus(s)))
    rows = rows.withColumn("loose", F.filter(judged, lambda s: s["surplus"] >= 0))
    rows = rows.withColumn("edges", edges(F.filter("loose", lambda s: s["order"] == 0)))
    # The candidates of one number stand side by side, the kinds in order.
    rows = rows.withColumn("loose", F.array_sort(F.filter("loose", lambda s: (s["order"] == 0) | ~touches(s, F.col("edges")))))

    def beaten(span: Column, place: Column) -> Column:
        def by(other: Column, earlier: bool) -> Column:
            same = (other["start"] == span["start"]) & (other["order"] > 0)
            ahead = other["surplus"] >= span["surplus"] if earlier else other["surplus"] > span["surplus"]
            return F.coalesce(same & ahead, F.lit(False))

        beside = [by(F.get("loose", place + step), step < 0) for step in (-2, -1, 1, 2)]
        return (span["order"] > 0) & reduce(Column.__or__, beside)

    rows = rows.withColumn("loose", F.filter("loose", lambda s, i: ~beaten(s, i)))
    names = F.array(*map(F.lit, KINDS))
    added = F.transform(
        "loose",
        lambda s: F.struct(
            s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), F.get(names, s["order"]).alias("kind")
        ),
    )
    return rows.withColumn("personal", joined([F.col("base"), added])).drop("loose", "edges")


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data in `text` replaced by a mark; columns stay as they are."""
    judge = learn_judge(labelled_candidates(docs, text))
    body = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    found = scan(docs.select(body, F.col(text).alias("text")), judge)
    clean = redacted(F.col("text"), F.col("personal"), MARK)
    return found.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts and a digest of that of fixed form, and all spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, learn_judge(labelled_candidates(docs)))
    return found.select(
        "doc_id",
        *(counted(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
