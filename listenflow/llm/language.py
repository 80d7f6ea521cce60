"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed into a fixed
number of slots. Each language has a few centroids, found by clustering its training
texts, so registers and spellings of one language may differ. A text gets the language
of the centroid with the largest cosine, and is rejected when even that one is far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm.folds import bounded_sample, in_fold
from listenflow.llm.session import prepare
from listenflow.llm.text_arrays import LOWER, NOT_LETTER, in_pieces, pieces, text_bytes

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each, of length 1), their languages and the weight of each slot."""

    languages: list[str]
    of_centroid: np.ndarray
    centroids: np.ndarray
    rarity: np.ndarray


def ngram_counts(texts: pa.Array, slots: int) -> np.ndarray:
    """How often each slot's n-grams of one to three bytes occur in each text, word edges included.

    All that isn't a letter counts as one space, so punctuation, digits and markup say nothing.
    """
    data, offsets = text_bytes(texts)
    symbols = np.where(NOT_LETTER[data], np.uint8(32), LOWER[data]).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)) * slots, np.diff(offsets))
    counts = np.zeros(len(texts) * slots, np.float32)
    grams = np.zeros(len(data), np.uint64)
    for length in (1, 2, 3):
        size = max(len(data) - length + 1, 0)
        grams = grams[:size] * np.uint64(256) + symbols[length - 1:]
        inside = (text[:size] == text[length - 1:]) & (grams != int.from_bytes(b" " * length, "big"))
        slot = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(slots)
        counts += np.bincount(text[:size][inside] + slot[inside].astype(np.int64), minlength=len(counts))
    return counts.reshape(len(texts), slots)


def normalised(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, clusters: int, rounds: int = 15) -> np.ndarray:
    """Up to ``clusters`` centroids by k-means on the sphere, starting from rows far from each other."""
    centroids = rows[:1]
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        centroids = normalised(np.array([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centroids


def train(documents: DataFrame, max_texts: int = 500, clusters: int = 4, slots: int = 4096) -> LanguageModel:
    """Learn from documents (doc_id, text, lang), about ``max_texts`` of each language.

    The bound keeps the fit's memory the same at any size. Rows without text or
    language are left out; without any row the model knows no language.
    """
    known = documents.where(F.col("lang").isNotNull() & has_letters("text")).select("doc_id", "text", "lang")

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for piece in pieces(texts, max_rows=256)
                         for row in ngram_counts(texts[piece], slots)], pa.binary())

    rows = bounded_sample(known, "doc_id", max_texts, by="lang").select("lang", counted("text").alias("counts"))
    rows = rows.toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, slots), np.float32), np.ones(slots, np.float32))
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, slots)
    rarity = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    vectors, of_row = normalised(np.log1p(counts) * rarity), np.array(rows.column("lang").to_pylist())
    languages = sorted(set(of_row))
    centroids = [clustered(vectors[of_row == language], clusters) for language in languages]
    return LanguageModel(languages, np.repeat(np.arange(len(languages)), [len(c) for c in centroids]),
                         np.vstack(centroids).astype(np.float32), rarity)


def has_letters(text: str) -> Column:
    """Does the text have a letter of any script? False for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel, reject_below: float = 0.0,
             language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``documents`` with the language of each text and the cosine to its centroid (0 to 1).

    Texts that are null or without letters are undetermined with score 0; so are those
    whose best cosine is under ``reject_below`` (they keep their score), and all texts
    if the model knows no language. Ties go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def nearest(texts: pa.Array) -> np.ndarray:
        vectors = normalised(np.log1p(ngram_counts(texts, len(shared.value.rarity))) * shared.value.rarity)
        cosines = vectors @ shared.value.centroids.T
        best = np.argmax(cosines, axis=1)
        return np.stack([shared.value.of_centroid[best], cosines[np.arange(len(best)), best]], axis=1)

    @F.arrow_udf("language int, cosine double")
    def placed(texts: pa.Array) -> pa.Array:
        found = in_pieces(texts, nearest, max_rows=1024)
        return pa.StructArray.from_arrays([pa.array(found[:, 0].astype(np.int32)), pa.array(np.clip(found[:, 1], 0, 1))],
                                          ["language", "cosine"])

    if not model.languages:
        return documents.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})
    found = documents.withColumn("_place", placed("text"))
    cosine = F.when(has_letters("text"), F.col("_place.cosine")).otherwise(0.0)
    name = F.element_at(F.array(*map(F.lit, model.languages)), F.col("_place.language") + 1)
    return found.withColumns({
        language: F.when(has_letters("text") & (cosine >= reject_below), name).otherwise(UNDETERMINED),
        score: cosine}).drop("_place")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which language is each document written? A quarter of the known languages is held out.

    Returns doc_id, held_out, lang_pred and score, the cosine to the nearest centroid.
    """
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = in_fold("doc_id", 4, 2)
    model = train(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
