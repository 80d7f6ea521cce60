"""Session settings for jobs over long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from listenflow import session

#: Texts are handed to Python in batches of at most so many bytes, whatever their length.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings all jobs depend on, and bound the bytes of a batch besides its rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return session.prepare(spark)
