"""Personal data in texts: patterns, word lists and context vote, and their reliability is learned.

Four kinds of spans have a fixed pattern and are always reported. Looser patterns add
candidates (numbers without a country code, spaced-out mail addresses, shorter cards)
that are only sometimes personal data. Several weak labelers vote on each candidate;
expectation-maximisation over the counts of vote patterns estimates how often each
labeler is right, and the resulting log-odds weights are the final span classifier.
Everything is built from SQL functions; only the few counted vote patterns reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.session import prepare

KINDS = ("email", "ip", "card", "phone")

#: The fixed patterns. A match can only begin where its run of characters begins or the
#: last match ended, and runs never give characters back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=(?:[ -]?[0-9]){15})(?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Looser forms of some kinds; the classifier decides on their matches.
LOOSE_PATTERNS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[a-z0-9-]{1,63}"
             r"(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[a-z0-9-]{1,63}){1,8}",
    "card": r"(?<![0-9.-])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9-])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
}

#: What a text must contain before a pattern is tried on it.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"(?i)[(\[] ?at ?[)\]]", "card": "3[47][0-9]{2}", "phone": "[0-9][.-][0-9]{4}"}

#: Words before a span that announce its kind.
CUES = {
    "email": ("mail", "contact", "write", "address"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "credit", "debit", "visa", "amex", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "cell", "fax", "contact", "reach"),
}

#: What the start or end of real data looks like: mail hosts in use, routable
#: addresses, card issuers, and area codes other than free-phone and service numbers.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|2[2-5][0-9]\.)",
    "card": "^[3-6]",
    "phone": r"^(?!\+?1?[ (.-]*(?:0|1|8[0-9]{2}\b|900))",
}

LABELERS = ("pattern", "gazetteer", "context", "variety")


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal data: a constant for its kind and a weight for each vote."""

    kinds: dict[str, float]
    votes: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Is a candidate with votes more likely personal data than not?"""
        constant = F.lit(0.0)
        for kind, odds in self.kinds.items():
            constant = F.when(span["kind"] == kind, odds).otherwise(constant)
        return sum((span[name].cast("double") * weight for name, weight in self.votes.items()), constant) > 0


def digits(text: Column) -> Column:
    """Only the digits of a text."""
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Is the last digit of a string of digits its right check digit?"""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    digit = F.transform(F.split(F.reverse(number), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    values = F.transform(digit, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.get(doubled, d)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str) -> Callable[[Column], Column]:
    """The rule that a match of a kind's fixed pattern must pass."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["match"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda span: F.when(F.length(digits(span["match"])).between(16, 19),
                                    passes_luhn(digits(span["match"]))).otherwise(False),
        "phone": lambda span: F.length(digits(span["match"])).between(8, 15),
    }[kind]


def with_matches(rows: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add the leftmost non-overlapping matches in ``text``: start, end (characters, end exclusive), match.

    The text between the matches gives their positions, as gaps and matches alternate.
    """
    rows = rows.withColumn(name, F.when(F.col("text").rlike(hint),
                                        F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(name))
    walked = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), F.col(name).alias("match")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, pair: F.struct(
            (done["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(pair["gap"])).alias("start"),
                (done["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("end"),
                pair["match"].alias("match")))).alias("spans")))
    return rows.withColumn(name, F.when(F.size(name) > 0, walked["spans"]).otherwise(none))


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_candidates``: every fixed and loose match with the labelers' votes.

    A loose match that touches a fixed one is left out. Null texts have no candidates.
    """
    rows, fixed, loose = documents, [], []
    for kind in KINDS:
        rows = with_matches(rows, f"_{kind}", PATTERNS[kind], HINTS[kind])
        fixed.append(F.transform(F.filter(f"_{kind}", is_valid(kind)), voted(kind, True)))
    rows = rows.withColumn("_fixed", F.concat(*fixed))
    for kind in LOOSE_PATTERNS:
        rows = with_matches(rows, f"_{kind}", LOOSE_PATTERNS[kind], LOOSE_HINTS[kind])
        free = F.filter(f"_{kind}", lambda span: ~F.exists(
            "_fixed", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])))
        loose.append(F.transform(free, voted(kind, False)))
    return rows.withColumn("_candidates", F.concat("_fixed", *loose)).drop("_fixed", *(f"_{kind}" for kind in KINDS))


def voted(kind: str, fixed: bool) -> Callable[[Column], Column]:
    """Turns a match into a candidate: kind, start, end and each labeler's vote."""

    def candidate(span: Column) -> Column:
        before = F.lower(F.substring(F.col("text"), F.greatest(span["start"] - 39, F.lit(1)),
                                     F.least(span["start"], F.lit(40))))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), span["start"].alias("start"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), F.lit(fixed).alias("pattern"),
            span["match"].rlike(GAZETTEER[kind]).alias("gazetteer"),
            before.rlike(rf"\b(?:e-?)?(?:{'|'.join(CUES[kind])})").alias("context"),
            (F.size(F.array_distinct(F.split(span["match"], ""))) > 5).alias("variety"))

    return candidate


def train(documents: DataFrame, rounds: int = 50) -> SpanClassifier:
    """Learn the labelers' reliabilities from their agreement, then a classifier from the estimated truth.

    Vote patterns are counted over all documents; there are at most 64 of them. A prior
    worth ten candidates says that a labeler is right in four cases of five, so kinds
    and labelers without candidates keep sensible weights.
    """
    counted = (with_candidates(documents.select("text")).select(F.explode("_candidates").alias("span"))
               .groupBy("span.kind", *(f"span.{name}" for name in LABELERS)).count().collect())
    patterns = [(row["kind"], [int(row[name]) for name in LABELERS], row["count"]) for row in counted]
    truth = [(sum(votes) + 0.5) / (len(LABELERS) + 1) for _, votes, _ in patterns]
    for _ in range(rounds):
        rates = {}
        for side in (0, 1):
            weights = [count * (t if side else 1 - t) for t, (_, _, count) in zip(truth, patterns, strict=True)]
            rates[side] = [(sum(w for w, (_, votes, _) in zip(weights, patterns, strict=True) if votes[i])
                            + (8 if side else 2)) / (sum(weights) + 10) for i in range(len(LABELERS))]
        share = {kind: prior_share(kind, truth, patterns) for kind in KINDS}
        truth = [1 / (1 + math.exp(-(log_odds(share[kind]) + evidence(votes, rates)))) for kind, votes, _ in patterns]
    weights = [log_odds(rates[1][i]) - log_odds(rates[0][i]) for i in range(len(LABELERS))]
    absent = evidence([0] * len(LABELERS), rates)
    return SpanClassifier({kind: log_odds(share[kind]) + absent for kind in KINDS}, dict(zip(LABELERS, weights, strict=True)))


def prior_share(kind: str, truth: Sequence[float], patterns: Sequence[tuple[str, list[int], int]]) -> float:
    """The estimated share of a kind's candidates that are personal data, drawn towards a half."""
    own = [(t * count, count) for t, (k, _, count) in zip(truth, patterns, strict=True) if k == kind]
    return (sum(t for t, _ in own) + 5) / (sum(count for _, count in own) + 10)


def log_odds(share: float) -> float:
    """The logarithm of the odds of a probability."""
    return math.log(share / (1 - share))


def evidence(votes: Sequence[int], rates: dict[int, list[float]]) -> float:
    """How much the votes speak for personal data, as log-odds."""
    return sum(math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
               for vote, yes, no in zip(votes, rates[1], rates[0], strict=True))


def find_personal_data(documents: DataFrame, classifier: SpanClassifier, name: str = "personal_data") -> DataFrame:
    """``documents`` with an array of spans, by kind and start: kind, start, end (characters), pattern.

    ``pattern`` marks the spans of fixed patterns, which are always kept. Texts that are
    null or empty have none. The column replaces one of the same name.
    """
    kept = F.filter("_candidates", lambda span: span["pattern"] | classifier.accepts(span))
    spans = F.transform(F.array_sort(kept), lambda span: F.struct(
        *(span[field].alias(field) for field in ("kind", "start", "end", "pattern"))))
    return with_candidates(documents).withColumn(name, spans).drop("_candidates")


def redact(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind in brackets; overlapping spans become one."""
    found = find_personal_data(documents, classifier, "_spans")
    text = F.col("text")
    walked = F.aggregate(
        F.array_sort(F.transform("_spans", lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"),
                                                                 span["kind"].alias("kind")))),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], text.substr(done["at"] + 1, span["start"] - done["at"]),
                F.lit("["), F.upper(span["kind"]), F.lit("]"))).alias("text")))
    whole = F.concat(walked["text"], text.substr(walked["at"] + 1, F.length(text)))
    return found.withColumn("text", F.when(F.size("_spans") > 0, whole).otherwise(text)).drop("_spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold mail and network addresses, card and phone numbers?

    Returns doc_id, the number of fixed-pattern spans of each kind, a fingerprint of
    those spans, and all spans as kind:start:end.
    """
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, train(documents), "spans")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda span: span["pattern"])
    kinds = F.transform(fixed, lambda span: span["kind"])
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
