"""An LSM-style index of hashed keys, stored as Parquet tables bucketed and sorted by key.

Each batch adds one such table, a *run*, at level 0. When a level has ``fan_in`` runs, they are
compacted into one at the next level, so the number of runs grows logarithmically. All runs use the
same bucketing, so Spark can sort-merge join a batch against them without shuffling any run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.sql_text import quoted
from riskweave.operators.rollup import union_all
from riskweave.runtime import SHUFFLE_SETTING, new_shared_folder
from riskweave.sources.location import Location
from riskweave.sources.warehouse import commit_version, iter_committed_versions


class SortedRuns:
    """Single-writer store of sorted runs under ``root`` (default: a new shared directory).

    ``merge`` reduces the union of several runs to the rows of a single run. The number of
    ``buckets`` is fixed by the first run and defaults to the session's shuffle partition count. A
    run is committed once its manifest exists. Compacted runs are left for a retention job to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: object | None,
        key: str,
        buckets: int | None = None,
        fan_in: int = 4,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.key = key
        self.fan_in = fan_in
        self.merge = merge
        self.root = Location(spark, root) if root else new_shared_folder(spark, "runs")
        self.buckets = buckets or int(spark.conf.get(SHUFFLE_SETTING))
        self.levels: dict[str, int] = {}
        self.last_batch = -1
        self._columns = ""
        if latest_version := next(iter_committed_versions(self.root), None):
            self._adopt(latest_version.folder.name, latest_version.manifest)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in any run, using one sort-merge anti-join per run."""
        df = df.repartition(self.buckets, self.key)
        for name in self.levels:
            df = df.join(
                self._open(name).select(self.key).hint("merge"), self.key, "left_anti"
            )
        return df

    def matched(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the stored entries by key, using one sort-merge join per run."""
        df = df.repartition(self.buckets, self.key)
        return union_all(
            df.join(self._open(name).hint("merge"), self.key) for name in self.levels
        )

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Write ``df`` as a new run, unless this or a later ``batch`` is already committed."""
        batch = self.last_batch + 1 if batch is None else batch
        if batch > self.last_batch:
            self._write(df, level=0, beside=self.levels, batch=batch)
        self._compact()

    def read(self) -> DataFrame:
        """Read and merge all active runs."""
        if not self.levels:
            raise FileNotFoundError(f"No batch has been added to {self.root}")
        return self._merged(self.levels)

    def _merged(self, names: Iterable[str]) -> DataFrame:
        """Merge the named runs.

        They are read as plain Parquet files because Spark 4.1 aggregates each run separately in a
        union of bucketed scans.
        """
        paths = (str(self.root / name) for name in names)
        return self.merge(self.spark.read.schema(self._columns).parquet(*paths))

    def _compact(self) -> None:
        level = 0
        while level <= max(self.levels.values()):
            other_runs = {
                name: run_level
                for name, run_level in self.levels.items()
                if run_level != level
            }
            runs_at_level = [name for name in self.levels if name not in other_runs]
            if len(runs_at_level) >= self.fan_in:
                self._write(
                    self._merged(runs_at_level), level + 1, other_runs, self.last_batch
                )
            level += 1

    def _write(
        self, df: DataFrame, level: int, beside: dict[str, int], batch: int
    ) -> None:
        def write_run(location: Location) -> None:
            writer = df.repartition(self.buckets, self.key).write.option(
                "path", str(location)
            )
            writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
            with self._table_name() as table:
                writer.saveAsTable(table, "parquet")

        manifest = {"level": level, "beside": beside, "batch": batch}
        manifest |= {"buckets": self.buckets, "columns": _schema_to_ddl(df)}
        self._adopt(
            commit_version(self.root, write_run, manifest).folder.name, manifest
        )

    def _adopt(self, name: str, manifest: dict) -> None:
        self.levels = {**manifest["beside"], name: manifest["level"]}
        self.last_batch, self.buckets = manifest["batch"], manifest["buckets"]
        self._columns = manifest["columns"]

    def _open(self, name: str) -> DataFrame:
        key = quoted(self.key)
        path = str(self.root / name).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({self._columns}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog, so a run is temporarily registered as an
        external table. Dropping it does not affect its files or the DataFrames that read them.
        """
        table = f"riskweave_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)
