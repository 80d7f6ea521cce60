"""Exact search for the largest inner products among vectors bucketed by length.

Vectors of similar length share a bucket. For a query with a known lower bound on its
k-th best product, a bucket's longest vector gives the cosine that a candidate must
reach. Buckets where that is over 1 are skipped; in the others, candidates are pruned
by length when the needed cosine is low, or by their value on the query's largest
coordinates when it is high. What remains is multiplied exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listenflow.llm.folds import bounded_sample
from listenflow.session import prepare

_HIGH_COSINE = 0.7


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Vectors (vec_id, embedding) with components floor(scale * x) as ``vector``, without repeated rows.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    x = lambda value: value.cast("double")
    broken = F.exists("embedding", lambda v: v.isNull() | F.isnan(x(v)) | (F.abs(x(v)) == float("inf")))
    return (vectors.where((F.size("embedding") > 0) & ~broken)
            .select("vec_id", F.transform("embedding", lambda v: F.floor(x(v) * scale)).alias("vector")).distinct())


def length(vector: str) -> Column:
    """The Euclidean length of a vector of whole numbers."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, v: total + v.cast("double") * v))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point only while every partial sum is a whole number it can hold."""
    a, b = queries.astype(np.float64), candidates.astype(np.float64)
    if np.linalg.norm(a, axis=-1).max() * np.linalg.norm(b, axis=-1).max() < 2**52:
        return (a @ b.T).astype(np.int64)
    return queries @ candidates.T


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 4096,
                 block_rows: int = 16_384, query_rows: int = 4096) -> DataFrame:
    """The k best candidates for each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and vector (``whole_numbers``). A query is never its own
    candidate; ties go to the smaller vec_id; fewer than k candidates are all returned.
    Only vectors of one dimension meet. ``sample`` bounds the vectors that every task
    sees for the first lower bounds; all others meet the queries in blocks of fixed size.
    """
    spark = vectors.sparkSession
    known = bounded_sample(vectors, "vec_id", sample).toArrow()
    seen = spark.sparkContext.broadcast(
        (known.column("vec_id").to_numpy(), [np.array(v, np.int64) for v in known.column("vector").to_pylist()]))

    @F.arrow_udf("long")
    def lower_bound(ids: pa.Array, own: pa.Array) -> pa.Array:
        floors = []
        for vec_id, vector in zip(ids.to_pylist(), own.to_pylist(), strict=True):
            usable = [v for i, v in zip(*seen.value, strict=True) if i != vec_id and len(v) == len(vector)]
            scores = products(np.array([vector]), np.array(usable))[0] if len(usable) >= k else []
            floors.append(int(np.partition(scores, -k)[-k]) if len(scores) else None)
        return pa.array(floors, pa.int64())

    measured = vectors.withColumns({"length": length("vector"), "dimension": F.size("vector")})
    measured = measured.withColumn("bucket", F.floor(F.log2(F.greatest("length", F.lit(1.0))) * 4))
    buckets = measured.groupBy("dimension", "bucket").agg(F.count("*").alias("rows"), F.max("length").alias("longest"))
    buckets = buckets.withColumn("blocks", F.ceil(F.col("rows") / block_rows)).drop("rows")
    parts = max(1, -(-queries.count() // query_rows))

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"),
                           length("vector").alias("query_length"), F.size("vector").alias("dimension"),
                           lower_bound("vec_id", "vector").alias("floor"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    asked = asked.join(buckets, "dimension")
    possible = F.col("floor").isNull() | (F.col("floor") <= F.col("query_length") * F.col("longest") * (1 + 1e-9))
    asked = asked.where(possible).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    offered = (measured.join(buckets, ["dimension", "bucket"])
               .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.col("blocks")))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    key = ["dimension", "bucket", "block", "part"]
    columns = [F.col(c).cast("long").alias(c) for c in key]

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.sort_by([("length", "descending")])
            ids, lengths = right.column("vec_id").to_numpy(), right.column("length").to_numpy()
            rows = matrix(right.column("vector"))
            asking = left.drop(["query_vector"]).to_pylist()
            for row, query in zip(asking, matrix(left.column("query_vector")), strict=True):
                near = np.flatnonzero(promising(query, row["query_length"], row["floor"], rows, lengths))
                near = near[ids[near] != row["query_id"]]
                if len(near):
                    scores = products(query[None], rows[near])[0]
                    best = np.lexsort([ids[near], -scores])[:k]
                    found.append(pa.table({"query_id": np.full(len(best), row["query_id"]),
                                           "query": np.full(len(best), row["query"]),
                                           "vec_id": ids[near][best], "score": scores[best]}))
        return pa.concat_tables(found) if found else schema.empty_table()

    schema = pa.schema({"query_id": pa.int64(), "query": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})
    found = (asked.select(*columns, "query_id", "query_vector", F.xxhash64("query_vector").alias("query"),
                          "query_length", "floor").groupBy(*key)
             .cogroup(offered.select(*columns, "vec_id", "vector", "length").groupBy(*key))
             .applyInArrow(searched, "query_id long, query long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def promising(query: np.ndarray, query_length: float, floor: int | None, rows: np.ndarray,
              lengths: np.ndarray) -> np.ndarray:
    """Which vectors of a bucket (longest first) may reach a product of ``floor`` with the query?"""
    if floor is None or floor <= 0 or not query_length:
        return np.ones(len(rows), bool)
    kept = lengths * query_length * (1 + 1e-9) >= floor
    needed = floor / (query_length * lengths[0]) if lengths[0] else 1.0
    if needed > _HIGH_COSINE:
        for axis in np.argsort(-np.abs(query))[:2]:
            off_axis = np.arccos(np.clip(query[axis] / query_length, -1, 1))
            off_query = np.arccos(min(needed, 1.0))
            value = rows[:, axis] / np.maximum(lengths, 1e-12)
            kept &= value >= np.cos(min(np.pi, off_axis + off_query)) - 1e-9
            kept &= value <= np.cos(max(0.0, off_axis - off_query)) + 1e-9
    return kept


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten vectors have the largest inner product with every hundredth one?"""
    prepare(spark)
    vectors = whole_numbers(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
