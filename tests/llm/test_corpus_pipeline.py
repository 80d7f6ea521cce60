"""Stages of the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from listenflow.llm import toxicity


def test_documents_called_toxic_go(spark, small_dir, monkeypatch):
    """The scores are made up for the test."""
    monkeypatch.setattr(toxicity, "train", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, model, name: docs.withColumn(name, F.col("doc_id") / 10))
    kept = corpus_pipeline.drop_toxic(spark, spark.range(10).withColumnRenamed("id", "doc_id"), small_dir)
    assert [row["doc_id"] for row in kept.orderBy("doc_id").collect()] == [0, 1, 2]
