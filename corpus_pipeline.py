"""From raw documents to token ids for training a language model.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark passages go, personal data is replaced by its kind, and what is left is
encoded. Each stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenflow.llm import contamination, personal_data, pieces, similar_documents, toxicity
from listenflow.llm.components import stored
from listenflow.llm.session import prepare


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = toxicity.TOXIC_FROM) -> DataFrame:
    """Documents that are not called toxic, by the labels of those at hand."""
    prepare(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and one row of repeated ones.

    Documents without an id or without words have no copies.
    """
    prepare(spark)
    groups = similar_documents.similar_groups(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    prepare(spark)
    found = contamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name="_passages")
    return found.where(F.size("_passages") == 0).drop("_passages")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with mail and network addresses, card and phone numbers replaced by their kind."""
    prepare(spark)
    redacted = personal_data.redact(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and token_ids of all documents, by the vocabulary in the folder TOKENIZER_DIR names."""
    prepare(spark)
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder first."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
