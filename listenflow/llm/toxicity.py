"""Toxicity scores from a word classifier that does not react to who is mentioned.

A sparse logistic regression over the beginnings of a text's words, so all forms of a word
count, and a word that comes up again counts more. Labelled texts that
name a group are paired with a copy that names another group of the same kind, and
the fit is penalised for every change of score between the two. So a group's name
can't become evidence for toxicity because toxic texts happen to mention it more often.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.folds import bounded_sample, in_fold
from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import LOWER, NOT_LETTER, in_pieces, pieces, span_hashes, text_bytes, word_bounds

#: Words that name groups of people; words of one line can replace each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("black", "white", "asian", "latino"), ("christian", "muslim", "jewish", "hindu", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("old", "young"), ("disabled", "deaf", "blind"), ("immigrant", "native"),
)

#: First bytes of characters of Thai, Chinese, Japanese and other scripts whose words can follow each other without spaces.
UNSPACED = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEE)])

#: First bytes of letters of Greek, Cyrillic, Hebrew, Arabic and their neighbours, which take two bytes.
TWO_BYTES = np.isin(np.arange(256), range(0xCE, 0xE0)).astype(np.int64)

#: Documents are called toxic from this score on.
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word slot and the constant term."""

    weights: np.ndarray
    bias: float
    slots: int


def word_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text, and the text of each.

    A word has a slot for its first six bytes and one for its first seven (letters, where a letter takes two bytes),
    and each of them another one from its second time in the text on. In scripts
    without spaces a word starts at every character.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, _ = word_bounds(data, offsets, NOT_LETTER)
    inner = np.flatnonzero(UNSPACED[data])
    if len(inner):
        every = np.union1d(starts, inner)
        starts, ends = every, ends[np.searchsorted(starts, every, "right") - 1]
    text = (np.searchsorted(offsets, starts, "right") - 1) * slots
    width = 1 + TWO_BYTES[data[starts]]
    found = []
    for size in (6, 7):
        name = span_hashes(data, starts, np.minimum(ends, starts + size * width))
        pairs, times = np.unique(text + ((name + np.uint64(size)) % np.uint64(slots)).astype(np.int64), return_counts=True)
        again = pairs[times > 1]
        found += [pairs, again - again % slots + (again % slots * 31 + 17) % slots]
    pairs = np.unique(np.concatenate(found))
    return pairs // slots, pairs % slots


class RunSums:
    """Sums of values over runs of places, so many places at a time that these stay in the processor's cache."""

    def __init__(self, places: np.ndarray, begins: np.ndarray, at_once: int = 1 << 16):
        cuts = np.unique(np.searchsorted(begins, np.arange(0, len(places) + at_once, at_once)))
        edges = np.append(begins, len(places))
        self.parts = [(places[edges[low]:edges[high]], begins[low:high] - begins[low])
                      for low, high in zip(cuts[:-1], cuts[1:], strict=True)]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.add.reduceat(values.take(places, mode="clip"), begins) for places, begins in self.parts])


def fit(text: np.ndarray, slot: np.ndarray, toxic: np.ndarray, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        slots: int = 1 << 18, sparsity: float = 5e-4, fairness: float = 1.0, steps: int = 300) -> ToxicityModel:
    """Fit by accelerated proximal gradient; ``fairness`` weighs the squared change of score under a swap.

    ``text`` and ``slot`` are the pairs of ``word_slots``, ``toxic`` has a 0 or 1 for each text.

    Without texts, or with one label only, every score is the share of toxic texts.
    """
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = ToxicityModel(np.zeros(slots, np.float32), float(np.log(rate / (1 - rate))), slots)
    if not 0 < toxic.sum() < len(toxic):
        return model
    counts = np.bincount(slot, minlength=slots)
    used = np.flatnonzero(counts >= 4)
    place = np.full(slots, -1, np.int32)
    place[used] = np.arange(len(used))
    column = place[slot]
    text, column = text[column >= 0].astype(np.int32), column[column >= 0]
    n, size, counts = len(toxic), len(used), counts[used]
    if not size:
        return model

    # In order of the text, as given, and in order of the word, what belongs together are neighbours.
    text_begins = np.flatnonzero(np.diff(text, prepend=-1))
    with_words, over_texts = text[text_begins], RunSums(column, text_begins)
    text_of, word_begins = text[np.argsort(column, kind="stable")], np.cumsum(counts) - counts
    over_words = RunSums(text_of, word_begins)
    del text, column
    swap_row, swap_column, swap_sign, swaps = swapped_terms(np.split(text_of, word_begins[1:]), used, identity_terms, slots)

    # Words that most texts have are scaled down: they tell little and would slow the fit.
    scale = np.sqrt(np.minimum(1, 0.02 * n / counts))

    def slopes(errors: np.ndarray, changes: np.ndarray) -> np.ndarray:
        slope = over_words(errors)
        if swaps:
            slope += np.bincount(swap_column, changes[swap_row] * swap_sign, size)
        return slope * scale

    def scores(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = weights * scale
        logit = np.zeros(n)
        logit[with_words] = over_texts(scaled)
        return logit, fairness / max(swaps, 1) * np.bincount(swap_row, scaled[swap_column] * swap_sign, swaps)

    steepest = np.ones(size)
    for _ in range(30):
        logit, change = scores(steepest / np.linalg.norm(steepest))
        steepest = slopes(logit / (4 * n), change)
    step = 0.9 / (np.linalg.norm(steepest) + 0.25)

    weights, bias, ahead, ahead_bias, pace = np.zeros(size), model.bias, np.zeros(size), model.bias, 1.0
    for _ in range(steps):
        logit, change = scores(ahead)
        error = (1 / (1 + np.exp(-np.clip(logit + ahead_bias, -30, 30))) - toxic) / n
        moved = ahead - step * slopes(error, change)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        new_bias = ahead_bias - step * error.sum()
        if ((ahead - new) * (new - weights)).sum() > 0:
            pace = 1.0  # momentum that points uphill starts anew
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - weights), new_bias + (pace - 1) / faster * (new_bias - bias)
        weights, bias, pace = new, new_bias, faster
    weights = weights * scale
    model.weights[used] = weights
    return ToxicityModel(model.weights, float(bias), slots)


def swapped_terms(texts: Sequence[np.ndarray], used: np.ndarray, identity_terms: Sequence[Sequence[str]],
                  slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """What a swap changes in the words of each text: rows of -1 (term that goes) and +1 (term that comes).

    ``texts`` has those that hold each of the ``used`` slots.
    Each mention is swapped for every other word of its line that the labelled texts know.
    """
    rows, columns, signs, count = [], [], [], 0
    for line in identity_terms:
        term, known = word_slots(pa.array(line), slots)
        known = [np.intersect1d(known[term == i], used) for i in range(len(line))]
        for gone, come in permutations([own for own in known if len(own)], 2):
            mentions = np.flatnonzero(np.bincount(np.concatenate([texts[i] for i in np.searchsorted(used, gone)])) == len(gone))
            change = np.concatenate([gone, come])
            rows.append(np.repeat(np.arange(count, count + len(mentions)), len(change)))
            columns.append(np.tile(np.searchsorted(used, change), len(mentions)))
            signs.append(np.tile(np.repeat([-1.0, 1.0], [len(gone), len(come)]), len(mentions)))
            count += len(mentions)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), 0
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(signs), count


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; an empty text gets the constant term's."""
    text, slot = word_slots(texts, model.slots)
    logit = np.bincount(text, model.weights[slot], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 12_000, slots: int = 1 << 18,
          **settings) -> ToxicityModel:
    """Fit on labelled documents (doc_id, text) and labels (doc_id, toxic).

    At most about ``max_examples`` labelled rows are used, so the fit takes the same
    memory at any size. Rows without text or label teach nothing; repeated ones count repeatedly.
    """
    known = bounded_sample(labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", max_examples)

    @F.arrow_udf("array<int>")
    def words(texts: pa.Array) -> pa.Array:
        found = [word_slots(texts[piece], slots) for piece in pieces(texts)]
        ends = np.concatenate([[0], *(np.bincount(text, minlength=piece.stop - piece.start)
                                      for (text, _), piece in zip(found, pieces(texts), strict=True))]).cumsum()
        slot = np.concatenate([np.zeros(0, np.int32), *(slot for _, slot in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32()))

    rows = (documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(known, "doc_id")
            .select(words("text").alias("words"), (F.col("toxic") > 0).cast("double").alias("toxic")).toArrow())
    lists = rows.column("words").combine_chunks()
    text = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    return fit(text, lists.flatten().to_numpy(), rows.column("toxic").to_numpy(), slots=slots, **settings)


def score(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``documents`` with a column for the probability that the text is toxic.

    Texts that are null or empty get the score of a text without words. The column
    replaces one of the same name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(in_pieces(texts, lambda piece: score_texts(piece, shared.value)))

    return documents.withColumn(name, scored("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """Which documents are toxic? Every document is scored; a quarter of the labels is held out.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = in_fold("doc_id", 4, 2)
    model = train(documents, labels.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
