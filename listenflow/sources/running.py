"""Tables that micro-batches keep current, safe to read while they change and after a stop.

Every micro-batch writes a folder of its own, ``batch_id=<id>``, which counts once Spark has marked it complete. A batch that
is run again after a crash writes the same folder again. Nothing is ever changed in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern, in order of name."""
    pattern, files = _path(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(pattern) or [])


def complete_folders(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the complete folders ``batch_id=<number>`` under a path, smallest first."""
    return sorted(int(found.split("/")[-2].split("=")[1]) for found in matching_paths(spark, f"{path}/batch_id=*/_SUCCESS"))


class Versions:
    """A small table written anew by each micro-batch; readers get the newest complete version."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._made: set[int] = set()

    def write(self, rows: DataFrame, batch_id: int, keep: int | None = 2) -> None:
        """Write a version; of those that this object wrote, only the newest ``keep`` stay (None: all)."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        self._made.add(batch_id)
        if keep:
            self.remove_below(rows.sparkSession, sorted(self._made)[-keep:][0])

    def remove_below(self, spark: SparkSession, batch_id: int) -> None:
        """Remove this object's own versions older than that."""
        for old in [made for made in self._made if made < batch_id]:
            path, files = _path(spark, f"{self.path}/batch_id={old}")
            files.delete(path, True)
            self._made.remove(old)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest complete version."""
        found = complete_folders(spark, self.path)
        if not found:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return spark.read.parquet(f"{self.path}/batch_id={found[-1]}")


class MergedTable:
    """A table that is the merger of what all micro-batches added, in whatever order it came.

    ``merge`` takes rows of several batches to the table's rows; merging merged rows again must give the same. A batch writes only
    its own rows. Every so many batches they are merged into a total, so that reading stays quick.
    """

    def __init__(self, path: str, schema: StructType | str, merge: Callable[[DataFrame], DataFrame], batches_per_total: int = 16):
        self.schema, self.merge, self.batches_per_total = schema, merge, batches_per_total
        self.pieces, self.totals = Versions(f"{path}/pieces"), Versions(f"{path}/totals")

    def start(self, rows: DataFrame) -> None:
        """What the table holds before the first batch; written once, also if the job is started again."""
        if -1 not in complete_folders(rows.sparkSession, self.totals.path):
            rows.write.mode("overwrite").parquet(f"{self.totals.path}/batch_id=-1")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows, in place of those of an earlier attempt of the same batch."""
        spark, every = rows.sparkSession, self.batches_per_total
        self.pieces.write(rows, batch_id, keep=None)
        if (batch_id + 1) % every == 0:
            self.totals.write(self.read(spark, batch_id + 1), batch_id)
            self.pieces.remove_below(spark, batch_id - every + 1)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table now, or as it was before a batch. Raises an error if a batch's rows are missing."""
        earlier = lambda found: [i for i in found if before is None or i < before]
        totals, pieces = (earlier(complete_folders(spark, part.path)) for part in (self.totals, self.pieces))
        # A total may be the one that an earlier attempt of the last batch wrote; its rows are the same.
        through = max(totals, default=-1)
        newer = [i for i in pieces if i > through]
        last = max(pieces, default=-1) if before is None else before - 1
        if newer != list(range(through + 1, last + 1)):
            raise FileNotFoundError(f"{self.pieces.path} lacks batches between {through + 1} and {last}")
        paths = [f"{self.totals.path}/batch_id={through}"] * (through in totals)
        paths += [f"{self.pieces.path}/batch_id={i}" for i in newer]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.merge(spark.read.schema(self.schema).parquet(*paths))
