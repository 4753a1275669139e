"""Secrets in texts: fixed forms, and random-looking strings found by two Markov models.

One model learns which character follows which in random strings, the other in
ordinary identifiers. A long token whose characters are much likelier under the
first (a log-likelihood ratio) is taken for a key or password, whatever its
form. Both models are counts of character pairs from labelled samples: digests
of documents in the alphabets that keys use, and the words of documents alone
and joined into identifiers. Everything runs as SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.spans import counted, find_spans, joined, listed, of_kind, overlaps, redacted
from inkwell.llm.tables import read_corpus

#: A name that announces a secret, then its value (group 2).
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
LEAST_ASSIGNED = 6
#: Access key ids, 20 characters or more.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
#: Runs of 24 or more hexadecimal digits.
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Tokens long enough to judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: How much likelier a token must be as a random string: e to this power.
LEAST_RATIO = 12.0
#: About so many different texts serve as samples, chosen by a hash.
SAMPLE_TEXTS = 1000
MARK = "[SECRET]"


@dataclass(frozen=True)
class PairModels:
    """For each pair of characters, how much likelier it is in a random string (log ratio), row by row."""

    ratios: tuple[float, ...]

    def ratio(self, token: Column) -> Column:
        """The greatest log-likelihood ratio of any stretch of a token, so that a key at the end of a path counts in full."""
        # One text literal, folded to an array when the query is planned, instead of thousands of literals.
        table = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast("array<double>")
        size = len(ALPHABET)
        places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

        def step(state: Column, place: Column) -> Column:
            pair = F.when(state["last"] >= 0, F.get(table, state["last"] * size + place)).otherwise(0.0)
            total = F.greatest(state["sum"] + pair, F.lit(0.0))
            return F.struct(place.alias("last"), total.alias("sum"), F.greatest(state["best"], total).alias("best"))

        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
        return F.aggregate(F.filter(places, lambda p: p >= 0), start, step, lambda state: state["best"])


def labelled_strings(docs: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> DataFrame:
    """`value` and `random` (boolean) of sample strings: a few per text, and all words, of about `texts` texts.

    Copies of a text count once.
    """
    hashed = docs.select(F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("key"))
    step = max(1, hashed.select("key").distinct().count() // texts)
    chosen = hashed.filter(F.pmod("key", F.lit(step)) == 0).groupBy("key").agg(F.first("text").alias("text"))
    digest = F.sha2("text", 512)
    base64 = F.base64(F.unhex(digest))
    upper = F.upper(F.regexp_replace(base64, "[+/=]", ""))
    random = chosen.select(F.explode(F.array(digest, base64, upper)).alias("value"), F.lit(True).alias("random"))
    words = chosen.select(F.regexp_extract_all("text", F.lit(r"[A-Za-z]{4,}"), F.lit(0)).alias("words"))
    joints = F.array(F.lit("_"), F.lit("-"), F.lit(""))
    names = F.transform("words", lambda w, i: F.concat(w, F.get(joints, i % 3), F.coalesce(F.get("words", i + 1), F.lit(""))))
    ordinary = words.select(F.explode(names).alias("value"), F.lit(False).alias("random"))
    return random.unionByName(ordinary)


def learn_pairs(samples: DataFrame) -> PairModels:
    """Fits both models to strings labelled `random` or not. No samples give even odds."""
    size = len(ALPHABET)
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    counted_pairs = (
        samples.filter(F.length("value") > 1)
        .select("random", F.explode(pairs).alias("pair"))
        .groupBy("random", "pair")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.forall(F.split("pair", ""), lambda c: F.instr(F.lit(ALPHABET), c) > 0))
        .collect()  # bounded by the alphabet
    )
    logs = {}
    for label in (True, False):
        counts = {row["pair"]: row["n"] for row in counted_pairs if row["random"] == label}
        for first in ALPHABET:
            total = sum(counts.get(first + second, 0) for second in ALPHABET)
            for second in ALPHABET:
                logs[label, first + second] = math.log((counts.get(first + second, 0) + 0.5) / (total + 0.5 * size))
    return PairModels(tuple(logs[True, a + b] - logs[False, a + b] for a in ALPHABET for b in ALPHABET))


def base_spans(text: Column) -> Column:
    """Secrets of fixed form, sorted."""
    long_enough = F.filter(
        find_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= LEAST_ASSIGNED
    )
    found = (long_enough, find_spans(text, ACCESS), find_spans(text, HEX))
    return joined([of_kind(spans, kind, i) for i, (spans, kind) in enumerate(zip(found, KINDS, strict=True))])


def scan(docs: DataFrame, models: PairModels, text: str = "text") -> DataFrame:
    """Adds `base` (secrets of fixed form) and `secrets` (those and random-looking tokens), sorted arrays of spans.

    A null text has no secrets.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    likely = F.filter(find_spans(body, TOKEN), lambda s: models.ratio(s["value"]) >= LEAST_RATIO)
    rows = docs.withColumns({"base": base_spans(body), "likely": of_kind(likely, "random", len(KINDS))})
    new = F.filter("likely", lambda s: ~overlaps(s, F.col("base")))
    return rows.withColumn("secrets", joined([F.col("base"), new])).drop("likely")


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret in `text` replaced by a mark; columns stay as they are."""
    models = learn_pairs(labelled_strings(docs, text))
    body = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    found = scan(docs.select(body, F.col(text).alias("text")), models)
    clean = redacted(F.col("text"), F.col("secrets"), MARK)
    return found.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of those of fixed form, and all spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, learn_pairs(labelled_strings(docs)))
    return found.select(
        "doc_id",
        *(counted(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
