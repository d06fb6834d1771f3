"""Versioned Parquet tables with atomic overwrites, appends and upserts.

Every write goes to a new version directory, such as ``<root>/<table>/v000001``, and is committed
only once its manifest exists. An interrupted job therefore leaves the previous state intact and is
safe to rerun. Nothing is ever deleted; :meth:`Warehouse.superseded` lists the directories that a
retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, dropwhile, islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import coalesce, lit, row_number, when
from pyspark.sql.types import StructType

from riskweave.functions.sql_text import quoted
from riskweave.operators.rollup import union_all
from riskweave.runtime import map_concurrently, new_shared_folder
from riskweave.sources.location import Location

KeyFilter = Callable[[DataFrame], DataFrame]

MANIFEST = "_manifest.json"
PARTS = "parts"
DRAFTS = "_drafts"

# Readers open every pending update, so the newest are compacted at this threshold. An older version
# is included only once the newer ones reach a given fraction of its size, which keeps write
# amplification logarithmic in the table size.
MAX_PENDING_UPDATES = 16
REWRITE_FROM_SHARE = 0.25

# Rows are written one at a time, with a dictionary lookup per column. Floating-point dictionaries
# grow large and save little, so they are disabled for tables with at least this many such columns.
MANY_FRACTIONS = 32


@dataclass(frozen=True)
class Version:
    """A committed table version."""

    folder: Location
    manifest: dict


def _list_version_folders(base_dir: Location) -> list[Location]:
    version_folders = [
        child
        for child in base_dir.children()
        if child.name[:1] == "v" and child.name[1:].isdigit()
    ]
    return sorted(
        version_folders, key=lambda folder: int(folder.name[1:]), reverse=True
    )


def iter_committed_versions(base_dir: Location) -> Iterator[Version]:
    """Iterate over the committed versions under ``base_dir``, newest first."""
    return (
        _load_version(folder)
        for folder in _list_version_folders(base_dir)
        if (folder / MANIFEST).exists()
    )


def _load_version(folder: Location) -> Version:
    return Version(folder, json.loads((folder / MANIFEST).read_bytes()))


def commit_version(
    base_dir: Location,
    write_files: Callable[[Location], object],
    manifest: dict,
    latest_version: Version | None = None,
) -> Version:
    """Call ``write_files`` on the next version directory under ``base_dir``, then commit it.

    Pass ``latest_version``, if known, to avoid listing all versions.
    """
    folders = (
        [latest_version.folder] if latest_version else _list_version_folders(base_dir)
    )
    candidates = (
        base_dir / f"v{number:06d}"
        for number in count(int(folders[0].name[1:]) + 1 if folders else 1)
    )
    folder = next(candidate for candidate in candidates if not candidate.exists())
    write_files(folder)
    (folder / MANIFEST).write_bytes(json.dumps(manifest).encode())
    return Version(folder, manifest)


def _make_writer(rows: DataFrame) -> DataFrameWriter:
    float_columns = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    plain_encoded_columns = (
        float_columns if len(float_columns) >= MANY_FRACTIONS else []
    )
    return rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_encoded_columns}
    )


class Warehouse:
    """Versioned tables under a root directory, which defaults to a new one on shared storage.

    A table is populated in one of three ways: by :meth:`write` and :meth:`upsert`, by
    :meth:`append`, or by :meth:`append_batch`.
    """

    def __init__(self, spark: SparkSession, root: object | None = None) -> None:
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_shared_folder(spark, "warehouse")
        )
        self._is_sole_writer = False
        self._last_written: dict[str, Version] = {}

    def as_sole_writer(self) -> Warehouse:
        """Return a handle to the same tables for a job that is their only writer, such as a stream.

        It caches each table's last written version instead of listing every version, so write cost
        stays constant however long the job runs.
        """
        sole_writer = copy.copy(self)
        sole_writer._is_sole_writer, sole_writer._last_written = True, {}
        return sole_writer

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._current_versions(name) or self._parts(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table, and return it read back from storage."""
        return self._scan(self._add(name, rows))

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently, and return them read back from storage."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_split(
        self, rows: DataFrame, table_specs: Mapping[str, tuple[Column, Sequence[str]]]
    ) -> list[DataFrame]:
        """Create or overwrite several tables in one pass over ``rows``, and return them as stored.

        ``table_specs`` maps each table to a predicate and its columns. A row is routed to the first
        matching table, if any. The files contain all columns, but each table exposes only its own.
        """
        staging_dir = self.root / DRAFTS / uuid.uuid4().hex
        routing_exprs = (
            when(predicate, index)
            for index, (predicate, _) in enumerate(table_specs.values())
        )
        routed_df = rows.withColumn("_table", coalesce(*routing_exprs)).filter(
            "_table IS NOT NULL"
        )
        _make_writer(routed_df).partitionBy("_table").parquet(str(staging_dir))

        def commit_partition(index: int, name: str) -> DataFrame:
            partition_dir = staging_dir / f"_table={index}"
            write_files = (
                partition_dir.move_to
                if partition_dir.exists()
                else Location.create_folder
            )
            schema = StructType(
                [rows.schema[column] for column in table_specs[name][1]]
            )
            return self._scan(self._commit(name, write_files, schema))

        return [commit_partition(index, name) for index, name in enumerate(table_specs)]

    def append(self, name: str, part_id: object, rows: DataFrame) -> DataFrame:
        """Append ``rows`` unless ``part_id`` already exists, and return the stored part."""
        part_name = f"{name}/{PARTS}/{part_id}"
        return (
            self.read(part_name)
            if self.exists(part_name)
            else self.write(part_name, rows)
        )

    def append_batch(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Append a batch idempotently. Batch ids must increase; replayed batches are skipped.

        Small batches are compacted as they accumulate, so readers open only a few directories.
        """
        versions = self._current_versions(name)
        if not versions:
            self._add(name, rows, batch=batch_id)
        elif batch_id > versions[0].manifest["batch"]:
            self._add_update(name, rows, versions, batch=batch_id)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert ``rows``, replacing stored rows with the same ``key``. Key matching is null-safe.

        ``rows`` must be unique by key. Only these rows are written, so cost scales with the change
        rather than the table. Files are sorted by key to enable data skipping on selective reads.
        The operation is idempotent. Returns ``rows`` read back from storage.
        """
        versions = self._current_versions(name)
        rows = rows.sortWithinPartitions(*key)
        if not versions:
            return self.write(name, rows)
        return self._scan(self._add_update(name, rows, versions, key=list(key)))

    def read(self, name: str, key_filter: KeyFilter = lambda rows: rows) -> DataFrame:
        """Read the table's current rows, applying the key-column filter before merging updates."""
        versions = self._current_versions(name)
        if versions:
            return self._combined(versions, key_filter)
        parts = self._parts(name)
        if not parts:
            raise FileNotFoundError(f"No table {name} in {self.root}")
        return key_filter(self._scan(_load_version(parts[0]), *parts[1:]))

    def superseded(self, name: str) -> list[Location]:
        """List the directories of replaced or abandoned writes, which new readers no longer open."""
        active_names = {version.folder.name for version in self._current_versions(name)}
        folders = _list_version_folders(self.root / name)
        not_in_progress = dropwhile(
            lambda folder: folder.name not in active_names, folders
        )
        return [folder for folder in not_in_progress if folder.name not in active_names]

    def publish(self, *names: str) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(quoted(name))

    def _add(self, name: str, rows: DataFrame, **metadata: object) -> Version:
        return self._commit(
            name,
            lambda path: _make_writer(rows).parquet(str(path)),
            rows.schema,
            **metadata,
        )

    def _commit(
        self,
        name: str,
        write_files: Callable[[Location], object],
        schema: StructType,
        **metadata: object,
    ) -> Version:
        manifest = {"schema": schema.jsonValue(), **metadata}
        new_version = commit_version(
            self.root / name, write_files, manifest, self._last_written.get(name)
        )
        if self._is_sole_writer and PARTS not in name.split("/"):
            self._last_written[name] = new_version
        return new_version

    def _current_versions(self, name: str) -> list[Version]:
        """Return the pending updates, newest first, followed by their base snapshot."""
        latest_version = self._last_written.get(name)
        versions = (
            [latest_version]
            if latest_version
            else list(islice(iter_committed_versions(self.root / name), 1))
        )
        while versions and "updates" in versions[-1].manifest:
            versions.append(
                _load_version(self.root / name / versions[-1].manifest["updates"])
            )
        return versions

    def _add_update(
        self,
        name: str,
        rows: DataFrame,
        prior_versions: Sequence[Version],
        **metadata: object,
    ) -> Version:
        new_version = self._add(
            name, rows, updates=prior_versions[0].folder.name, **metadata
        )
        if len(prior_versions) >= MAX_PENDING_UPDATES:
            versions_to_merge, older_versions = _split_for_merge(
                [new_version, *prior_versions]
            )
            rows = self._combined(versions_to_merge)
            if "key" in metadata:
                rows = rows.sortWithinPartitions(*metadata["key"])
            parent_ref = (
                {"updates": older_versions[0].folder.name} if older_versions else {}
            )
            self._add(name, rows, **parent_ref, **metadata)
        return new_version

    def _combined(
        self, versions: Sequence[Version], key_filter: KeyFilter = lambda rows: rows
    ) -> DataFrame:
        """Merge ``versions``, given newest first. For keyed tables, keep the latest row per key."""
        key = versions[0].manifest.get("key")
        if not key or len(versions) == 1:
            return key_filter(
                self._scan(versions[0], *(version.folder for version in versions[1:]))
            )
        *updates, base_df = (key_filter(self._scan(version)) for version in versions)
        changes_df = _get_latest_rows(updates, key)
        join_condition = [
            base_df[column].eqNullSafe(changes_df[column]) for column in key
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def _parts(self, name: str) -> list[Location]:
        """Find the latest committed directory of each appended part without reading manifests."""
        parts_dir = self.root / name / PARTS
        latest_by_part = {
            part: version for part, version, _ in parts_dir.find(f"*/v*/{MANIFEST}")
        }
        return [parts_dir / part / version for part, version in latest_by_part.items()]

    def _scan(self, version: Version, *extra_folders: Location) -> DataFrame:
        schema = StructType.fromJson(version.manifest["schema"])
        return self.spark.read.schema(schema).parquet(
            *map(str, (version.folder, *extra_folders))
        )


def _split_for_merge(
    versions: Sequence[Version],
) -> tuple[Sequence[Version], Sequence[Version]]:
    """Split ``versions`` into the newest ones to compact (at least two) and the older remainder.

    The remainder starts at the first version that is much larger than all newer ones combined.
    """
    sizes = [version.folder.size() for version in versions]
    merge_count = 2
    while (
        merge_count < len(sizes)
        and sum(sizes[:merge_count]) >= REWRITE_FROM_SHARE * sizes[merge_count]
    ):
        merge_count += 1
    return versions[:merge_count], versions[merge_count:]


def _get_latest_rows(updates: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key from ``updates``, given newest first."""
    if len(updates) == 1:
        return updates[0]
    all_updates_df = union_all(
        rows.withColumn("_age", lit(age)) for age, rows in enumerate(updates)
    )
    recency_rank = row_number().over(Window.partitionBy(*key).orderBy("_age"))
    return (
        all_updates_df.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_age", "_recency")
    )
