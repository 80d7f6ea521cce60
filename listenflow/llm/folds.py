"""Held-out folds by document id, the same in every run and on every cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True for the documents of one fold; a document without an id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, at_most: int, by: str | None = None) -> DataFrame:
    """About ``at_most`` rows, or as many for each value of ``by``, chosen by a hash of ``key``.

    Only counts reach the driver (one for each value of ``by``, which must be a column of
    few values); the sample is a filter on the scan, so nothing is shuffled and a lost
    task finds the same rows again. Smaller inputs are kept whole.
    """
    part = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(1 << 30)
    if by is None:
        return rows.where(part < at_most / max(rows.count(), 1))
    shares = [F.lit(x) for row in rows.groupBy(by).count().collect() for x in (row[by], at_most / row["count"])]
    return rows.where(part < F.element_at(F.create_map(*shares), F.col(by))) if shares else rows
