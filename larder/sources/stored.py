"""Versioned output tables that support atomic replacement and updates on plain files.

Each write goes to its own folder and is committed by creating a marker file. Readers never see partial writes,
an interrupted job can be rerun safely, and nothing is overwritten or deleted. A table supports one writer
at a time. ``superseded`` lists the folders that a retention policy may remove.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, xxhash64

from larder.operators.lookups import broadcast_if_small
from larder.operators.ranking import first_per_group
from larder.operators.reshape import create_small_df
from larder.sources.files import create_folder, create_marker, list_names, size_bytes

_VERSION_NAME = re.compile(r"\d{12}-(whole|changes)-[0-9a-f]{12}")


class Version(NamedTuple):
    """A committed write: either a full snapshot or the changes since the previous version."""

    number: int
    is_whole: bool
    path: str


class VersionedTable:
    """A table stored as a folder of numbered, committed versions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return max((version.number for version in self._versions()), default=-1)

    def superseded(self) -> list[str]:
        """List the folders not needed to read the table or retry its latest write, including aborted writes.

        Folders numbered above the latest version are excluded, since their writes may still be in progress.
        """
        latest = self.latest_version()
        required_paths = {
            version.path
            for version in (*self._current(), *self._current(as_of=latest - 1))
        }
        version_names = [
            name
            for name in list_names(self.spark, self.path)
            if _VERSION_NAME.fullmatch(name)
        ]
        return sorted(
            {
                f"{self.path}/{name}"
                for name in version_names
                if int(name.split("-")[0]) <= latest
            }
            - required_paths
        )

    def _versions(self) -> list[Version]:
        names = list_names(self.spark, f"{self.path}/_published")
        return [
            Version(int(name.split("-")[0]), "-whole-" in name, f"{self.path}/{name}")
            for name in names
        ]

    def _current(self, as_of: int | None = None) -> list[Version]:
        """Return the latest full snapshot and the incremental versions after it, up to ``as_of``."""
        versions = [
            version
            for version in self._versions()
            if as_of is None or version.number <= as_of
        ]
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.is_whole),
            default=0,
        )
        return versions[snapshot_index:]

    def _is_stored(self, version: int) -> bool:
        """Return whether this is a retry of the latest write. Raise on older versions, which indicate a stale writer."""
        latest = self.latest_version()
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot take version {version}"
            )
        return version == latest

    def _publish(
        self, version: int, is_snapshot: bool, write_fn: Callable[[str], None]
    ) -> None:
        name = f"{version:012d}-{'whole' if is_snapshot else 'changes'}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{name}")
        create_marker(self.spark, f"{self.path}/_published/{name}")

    def _scan(self, versions: Sequence[Version], schema: str) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )


class SnapshotTable(VersionedTable):
    """A Parquet table that is fully replaced on each run."""

    def __init__(self, spark: SparkSession, path: str, schema: str = ""):
        """If ``schema`` is omitted, it is inferred from the stored files."""
        super().__init__(spark, path, schema)

    @classmethod
    def store(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table at ``path`` with ``df`` and read it back."""
        table = cls(df.sparkSession, path, df.schema.toNullable().toDDL())
        table.replace(df, partition_by)
        return table.read()

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Atomically replace the table's contents with ``df``."""
        if partition_by:
            # Unlike a repartition, a rebalance splits skewed partitions.
            df = df.hint("rebalance", *partition_by)
        self._publish(
            self.latest_version() + 1,
            True,
            self._writer(df).partitionBy(*partition_by).save,
        )

    def replace_by(self, write_fn: Callable[[str], None]) -> None:
        """Like ``replace``, but call ``write_fn`` to populate the new version's folder. It may write nothing."""

        def write_folder(location: str) -> None:
            write_fn(location)
            create_folder(self.spark, location)

        self._publish(self.latest_version() + 1, True, write_folder)

    def location(self, version: int | None = None) -> str:
        """Return the data folder for ``version`` (default: latest)."""
        versions = self._current(version)
        if not versions:
            raise FileNotFoundError(f"Nothing has been published to {self.path}")
        return versions[-1].path

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest)."""
        return self.spark.read.load(
            self.location(version), "parquet", self.schema or None
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class CsvTable(SnapshotTable):
    """A snapshot table stored as UTF-8 CSV files with a header. All strings round-trip unchanged.

    Quotes are escaped by doubling, null is an empty field and the empty string is ``""``.
    """

    DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Multiline CSV files are not splittable across tasks, so keep them small.
    ROWS_PER_FILE = 1_000_000

    def read(self, version: int | None = None) -> DataFrame:
        # Spark reads "" as null unless nullValue is set to something else. A random sentinel matches no real value.
        reader = self.spark.read.options(
            **self.DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        return reader.load(self.location(version), "csv", self.schema or None)

    def files(self) -> list[str]:
        """Return the paths of the CSV files in the latest version."""
        folder = self.location()
        return [
            f"{folder}/{name}"
            for name in list_names(self.spark, folder)
            if name.endswith(".csv")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("csv").options(
            **self.DIALECT, maxRecordsPerFile=self.ROWS_PER_FILE
        )


class AppendTable(VersionedTable):
    """An append-only table written in versioned batches."""

    def append(self, version: int, df: DataFrame) -> None:
        """Append a batch. Retrying the latest version is a no-op."""
        if not self._is_stored(version):
            self._publish(version, False, df.write.parquet)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._scan(self._current(), self.schema)

    def locations(self) -> list[str]:
        """Return the folders of all batches, in version order."""
        return [version.path for version in self._current()]

    def batch(self, version: int) -> DataFrame:
        """Read a single batch."""
        return self._scan(
            [commit for commit in self._versions() if commit.number == version],
            self.schema,
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by versioned batches of upserts and deletes.

    Each batch writes only its changes, and readers take the latest row per key. Once ``compact_after`` versions
    have accumulated and their changes are at least as large as the last full snapshot, the next batch compacts the
    table. Compaction therefore costs at most twice what the batches wrote. Null is treated as a regular key value.

    ``time_key`` names a column that increases over time and never decreases for a given key. It lets reads of
    recent rows skip older files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time_key: str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.time_key = time_key
        self.compact_after = compact_after

    def merge(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply a batch of changes. A key in both inputs is upserted. Retrying the latest version is a no-op."""
        if self._is_stored(version):
            return
        changes_df = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstone_cols = [
                name for name in deletes.columns if name in (*self.key, self.time_key)
            ]
            tombstones_df = deletes.select(*tombstone_cols, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version).cast("long"))
        current_versions = self._current()
        should_compact = len(
            current_versions
        ) >= self.compact_after and self._is_mostly_changes(current_versions)
        if should_compact:
            changes_df = self._newest(
                self._log(current_versions).unionByName(changes_df)
            )
            if self.time_key:
                changes_df = changes_df.orderBy(self.time_key, *self.key)
        self._publish(version, should_compact, changes_df.write.parquet)

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of version ``as_of`` (default: latest).

        ``matching`` filters on some of the key columns and may also give a lower bound for ``time_key``. The filter
        is applied before deduplication, so that a small batch does not shuffle a large table.
        """
        log_df = self._log(self._current(as_of))
        if matching is not None:
            log_df = self._with_keys(self._recent(log_df, matching), matching)
        return self._newest(log_df).drop("_version", "_deleted")

    def find(self, as_of: int, matching: DataFrame) -> DataFrame:
        """Like ``read``, but optimized for a large ``matching`` with few keys in the table. Scans ``matching`` twice.

        The first pass shuffles only key hashes. Full keys are then compared for the hashes present on both sides.
        """
        versions = self._current(as_of)
        if not versions:
            return self._scan(versions, self.schema)
        log_df = self._recent(self._log(versions), matching)
        key_cols = [name for name in matching.columns if name in self.key]
        key_hash = xxhash64(
            *[col(name).cast(log_df.schema[name].dataType) for name in key_cols]
        )
        stored_hashes_df, lookup_hashes_df = (
            df.select(key_hash.alias("_digest")).distinct() for df in (log_df, matching)
        )
        common_hashes_df = broadcast_if_small(
            stored_hashes_df.join(lookup_hashes_df, "_digest")
        )
        log_df, matching = (
            df.join(common_hashes_df, key_hash == col("_digest"), "left_semi")
            for df in (log_df, matching)
        )
        return self._newest(self._with_keys(log_df, matching)).drop(
            "_version", "_deleted"
        )

    def upserted(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by a single batch."""
        log_df = self._log(
            [commit for commit in self._versions() if commit.number == version]
        )
        return log_df.filter((col("_version") == version) & ~col("_deleted")).drop(
            "_version", "_deleted"
        )

    def _recent(self, log_df: DataFrame, matching: DataFrame) -> DataFrame:
        if self.time_key not in matching.columns:
            return log_df
        time_col = col(self.time_key)
        return log_df.filter(
            (time_col >= matching.agg(F.min(time_col)).scalar()) | time_col.isNull()
        )

    def _with_keys(self, log_df: DataFrame, matching: DataFrame) -> DataFrame:
        join_key = struct(*[name for name in matching.columns if name in self.key])
        return log_df.join(
            matching.select(join_key.alias("_wanted")).distinct(),
            join_key == col("_wanted"),
            "left_semi",
        )

    def _is_mostly_changes(self, versions: Sequence[Version]) -> bool:
        return (
            sum(
                size_bytes(self.spark, version.path) * (-1 if version.is_whole else 1)
                for version in versions
            )
            >= 0
        )

    def _log(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions, f"{self.schema}, _deleted boolean, _version bigint")

    def _newest(self, log_df: DataFrame) -> DataFrame:
        return first_per_group(log_df, self.key, [desc("_version"), "_deleted"]).filter(
            ~col("_deleted")
        )
