"""Ordered scans per group that stay parallel when one group is huge.

A plain ``lag`` over ``Window.partitionBy(listener)`` sends all rows of a
listener to one task; a shared venue account or a chart-topping artist can
hold a third of the data. These helpers cut each group into time buckets:

1. a window per (group, bucket) handles every row that has a predecessor in
   its own bucket;
2. the bucket edges (first and last row of every bucket, two rows per
   bucket) are scanned per group, which is tiny;
3. the first rows of each bucket learn from the edges what came before.

The result is exact for any bucket width; the width only trades the size of
a bucket task against the size of the summary. Group keys may be NULL (NULL
is one group). Ordering is ascending with NULLs first on every order column,
and the bucket must not decrease along that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Default bucket width: one hour of event time.
DEFAULT_BUCKET_SECONDS = 3600
_NO_TIME_BUCKET = -(2**50)


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp; a NULL time falls into the first bucket."""
    c = F.col(ts) if isinstance(ts, str) else ts
    b = F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")
    return F.coalesce(b, F.lit(_NO_TIME_BUCKET).cast("long"))


def with_time_buckets(df: DataFrame, time_col: str, seconds: int = DEFAULT_BUCKET_SECONDS,
                      name: str = "_bucket") -> DataFrame:
    """Add ``name``: the fixed-width time bucket of each row, which grows with time."""
    return df.withColumn(name, time_bucket(time_col, seconds))


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    return F.lit(0).cast(dtype)


def _group_columns(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Non-null surrogates of the group keys: (is NULL, value or a default) per key.

    Plain equality on the surrogates is NULL-safe equality on the keys, and
    keeps the window's hash partitioning usable by the join that follows.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"_gn{i}", F.col(k).isNull()).withColumn(
            f"_gv{i}", F.coalesce(F.col(k), _default_for(dtype)))
        cols += [f"_gn{i}", f"_gv{i}"]
    return df, cols


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  values: list[str], name: str = "prev", initial: DataFrame | None = None) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the previous row of the group, NULL for the first.

    The struct is non-NULL whenever a previous row exists, even if its
    fields are NULL, so "no previous row" and "previous value NULL" differ.
    ``initial`` (the group keys plus ``values``) gives a group's value before
    its first row, such as state saved by an earlier run.

    Rows with a predecessor in their own bucket get it from the bucket
    window. Only each bucket's first row needs more: it is found, together
    with the bucket's last row, in the small set of bucket edges (two rows
    per bucket), where a window per group links each first row to the
    previous bucket's last row. Both parts read the same bucket shuffle, and
    no join touches the large side.
    """
    cols = df.columns
    df, gcols = _group_columns(df, keys)
    df = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(*gcols, "_b").orderBy(*order)
    row = F.struct(*values)
    df = (df.withColumn("_prev_in", F.lag(row).over(w_in))
          .withColumn("_is_last", F.lead(F.lit(1)).over(w_in).isNull()))
    is_first = F.col("_prev_in").isNull()

    inner = df.where(~is_first).select(*cols, F.col("_prev_in").alias(name))

    edges = df.where(is_first | F.col("_is_last"))
    w_edges = Window.partitionBy(*gcols).orderBy("_b", *order)
    edges = edges.withColumn("_prev_edge", F.lag(row).over(w_edges)).where(is_first)
    if initial is not None:
        init, _ = _group_columns(initial, keys)
        edges = edges.join(init.select(*gcols, F.struct(*values).alias("_init")), on=gcols, how="left")
        edges = edges.withColumn("_prev_edge", F.coalesce(F.col("_prev_edge"), F.col("_init")))
    firsts = edges.select(*cols, F.col("_prev_edge").alias(name))
    return inner.unionByName(firsts)


def with_gap_sessions(df: DataFrame, keys: list[str], order: list[str], time_col: str, bucket: Column,
                      gap_micros: int, name: str) -> DataFrame:
    """Add ``name``: the start time of the row's gap session within its group.

    Rows must all have a time. A row starts a session when it is the group's
    first or comes more than ``gap_micros`` after the previous row. Session
    starts only grow along the order, so the start in effect is the running
    maximum of start times.

    Within a bucket, rows after its first inner start are settled by the
    bucket window alone. The bucket edges (first and last row) are scanned
    per group to find whether each bucket's first row opens a session and
    which start is carried in from earlier buckets; the bucket's remaining
    leading rows take that start through a small per-bucket table. Every
    part reads the same bucket shuffle.
    """
    cols = df.columns
    df, gcols = _group_columns(df, keys)
    df = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(*gcols, "_b").orderBy(*order)
    t = F.unix_micros(F.col(time_col))
    df = df.withColumn("_prev_t", F.lag(t).over(w_in))
    inner = F.when(F.col("_prev_t").isNotNull() & ((t - F.col("_prev_t")) > F.lit(gap_micros)), F.col(time_col))
    df = (df.withColumn("_inner_run", F.max(inner).over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
          .withColumn("_is_last", F.lead(F.lit(1)).over(w_in).isNull()))
    is_first = F.col("_prev_t").isNull()

    settled = df.where(F.col("_inner_run").isNotNull()).select(*cols, F.col("_inner_run").alias(name))

    w_edges = Window.partitionBy(*gcols).orderBy("_b", *order)
    w_bucket = Window.partitionBy(*gcols, "_b")
    edges = df.where(is_first | F.col("_is_last")).withColumn("_prev_edge_t", F.lag(t).over(w_edges))
    opens = F.col("_prev_edge_t").isNull() | ((t - F.col("_prev_edge_t")) > F.lit(gap_micros))
    edges = edges.withColumn("_opens", F.when(is_first, opens))
    edges = (edges.withColumn("_bucket_opens", F.max("_opens").over(w_bucket))
             .withColumn("_bucket_first", F.min(time_col).over(w_bucket)))
    last_start = F.greatest(F.col("_inner_run"), F.when(F.col("_bucket_opens"), F.col("_bucket_first")))
    edges = edges.withColumn("_own", F.when(F.col("_is_last"), last_start))
    edges = edges.withColumn("_carry", F.max("_own").over(w_edges.rowsBetween(Window.unboundedPreceding, -1)))
    firsts = (edges.where(is_first)
              .withColumn("_start", F.when(F.col("_opens"), F.col(time_col)).otherwise(F.col("_carry"))))

    leading = df.where(F.col("_inner_run").isNull() & ~is_first)
    bucket_starts = firsts.select(*gcols, "_b", "_start")
    leading = leading.join(bucket_starts, on=[*gcols, "_b"], how="left")
    return (settled
            .unionByName(firsts.select(*cols, F.col("_start").alias(name)))
            .unionByName(leading.select(*cols, F.col("_start").alias(name))))


def with_running_max(df: DataFrame, keys: list[str], time_col: str, value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the group's rows up to the row's own time, equal times included.

    A window per (group, bucket) covers the row's own bucket; what came before is the running maximum over one row per bucket.
    """
    cols = df.columns
    df, gcols = _group_columns(df, keys)
    df = df.withColumn("_b", bucket)
    earlier = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*gcols, "_b").agg(F.max(value).alias("_top"))
              .select(*gcols, "_b", F.max("_top").over(earlier).alias("_before")))
    here = F.max(value).over(Window.partitionBy(*gcols, "_b").orderBy(time_col))
    return (df.withColumn("_here", here).join(before, [*gcols, "_b"])
            .select(*cols, F.greatest("_here", "_before").alias(name)))
