"""The stored plays table: batches as they came, and dates put together or updated since.

Each micro-batch appends a folder ``batch_id=<id>`` with a folder for each play date in it. A rewrite puts the rows of some dates
into a new generation under ``_merged``, without touching what is there. Readers take each date from its newest complete generation,
and add the batches that came after it. A generation counts from the moment Spark marks it complete, so every row
is found exactly once before, during and after a rewrite, and one that was stopped leaves no trace. Batches and generations
that a newer one replaces are no longer read; remove them when no reader from before is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listenflow import schemas
from listenflow.sources.running import complete_folders, matching_paths


class StoredPlays:
    """A plays table with a ``play_date`` column, which files leave to the names of their folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType = schemas.CONSUMED_PLAYS):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _generations(self) -> list[tuple[int, int, str]]:
        """Complete generations, oldest first: number, the last batch that it covers, and path."""
        found = [path.rsplit("/", 1)[0] for path in matching_paths(self.spark, f"{self.path}/_merged/generation=*/through=*/_SUCCESS")]
        return sorted((*(int(part.split("=")[1]) for part in path.split("/")[-2:]), path) for path in found)

    def _dates(self, folder: str) -> dict[str, str]:
        """The folder of each play date in a batch or generation."""
        return {path.rsplit("/", 1)[1]: path for path in matching_paths(self.spark, f"{folder}/play_date=*")}

    def merged_through(self) -> int:
        """The last batch that a rewrite has covered, -1 before the first."""
        return max((batch for _, batch, _ in self._generations()), default=-1)

    def read(self, through: int | None = None, dates: set[str] | None = None) -> DataFrame:
        """All rows; without those of batches after ``through``, and only of the dates with the given folder names."""
        newest: dict[str, tuple[str, str]] = {}
        for *_, path in self._generations():
            newest |= {date: (path, folder) for date, folder in self._dates(path).items()}
        merged = self.merged_through()
        batches = [i for i in complete_folders(self.spark, self.path) if i > merged and (through is None or i <= through)]
        found = [part for date, part in newest.items() if dates is None or date in dates]
        for batch in batches:
            folder = f"{self.path}/batch_id={batch}"
            found += [(self.path, folder)] if dates is None else [
                (self.path, part) for date, part in self._dates(folder).items() if date in dates]
        frames = [self.spark.read.schema(self.schema).option("basePath", base)
                  .parquet(*[folder for of, folder in found if of == base]).select(*self.schema.names)
                  for base in dict.fromkeys(base for base, _ in found)]
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], self.schema)

    def rewrite(self, rows: DataFrame, through: int) -> None:
        """Replace the dates that occur in ``rows``; these hold all that the batches up to ``through`` have of them."""
        number = max((number for number, *_ in self._generations()), default=-1) + 1
        (rows.select(*self.schema.names).hint("rebalance", "play_date").write.mode("overwrite").partitionBy("play_date")
         .parquet(f"{self.path}/_merged/generation={number}/through={through}"))

    def merge_batches(self) -> None:
        """Put the rows of all batches so far into one folder for each date.

        Only dates with new rows are written again. A consumer may append meanwhile; run one rewrite of a table at a time.
        """
        merged = self.merged_through()
        new = [i for i in complete_folders(self.spark, self.path) if i > merged]
        if new:
            dates = {date for batch in new for date in self._dates(f"{self.path}/batch_id={batch}")}
            self.rewrite(self.read(new[-1], dates), new[-1])

    def update(self, changes: DataFrame) -> None:
        """Give merged plays new values: ``changes`` has their ``id``, ``play_date`` and the columns to set.

        Only dates with changes are written again. Batches that aren't merged yet stay as they are.
        """
        dates = {f"play_date={row[0] or '__HIVE_DEFAULT_PARTITION__'}" for row in changes.select("play_date").distinct().collect()}
        if dates:
            names = [name for name in changes.columns if name not in ("id", "play_date")]
            new = changes.select("id", F.struct(*names).alias("_new"))
            rows = self.read(self.merged_through(), dates).join(new, "id", "left")
            self.rewrite(rows.withColumns({name: F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col("_new")[name])
                                           for name in names}), self.merged_through())
