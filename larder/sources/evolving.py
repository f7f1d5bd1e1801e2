"""Load deliveries of Parquet files into a single table with schema evolution.

Spark fills missing columns with nulls, and schema merging hides which file lacked them. This module therefore
inspects the footer of every new file and reads files in groups that share a schema.

Load cost is proportional to the incoming data. Each delivery is stored once with its original types and widened on
read, so adding or widening a column needs no rewrite. A ledger tracks the committed folders, and changes become
visible to readers only when it is published.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from larder.operators.reshape import create_small_df, union_by_name
from larder.session import run_concurrently
from larder.sources.files import get_file_stats, parquet_layout, write_text
from larder.sources.stored import SnapshotTable

LOADED = "loaded"
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"
RESERVED_COLUMN = "reserved_column"
DELIVERY_COLUMN = "delivery"
_LEDGER_SCHEMA = (
    f"{DELIVERY_COLUMN} int, status string, problem_column string, problem_file string, delivered_rows bigint, "
    "location string, stored_schema string, fingerprint string"
)
# Types in the same family widen to a common type. Any other type is compatible only with itself.
_TYPE_FAMILIES = {"number": NumericType, "time": (DateType, TimestampNTZType)}
_MAX_FOOTER_READERS = 16
_MAX_CONCURRENT_DELIVERIES = 8


class ValidationResult(NamedTuple):
    """A delivery's load status and, if it was rejected, the first invalid column and an affected file."""

    status: str = LOADED
    problem_column: str | None = None
    problem_file: str | None = None


class LedgerEntry(NamedTuple):
    """The ledger record for one delivery. ``location`` points to its rows, in the table or in quarantine."""

    delivery: int
    status: str
    problem_column: str | None
    problem_file: str | None
    delivered_rows: int
    location: str | None
    stored_schema: str | None
    fingerprint: str


class FileGroup(NamedTuple):
    """Files, or folders of files, that share a schema."""

    schema: StructType
    files: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files using their shared schema."""
        return spark.read.schema(self.schema).parquet(*self.files)


class EvolvingTable:
    """A table folder containing the loaded ``rows``, a ``quarantine`` and a ``ledger`` with one entry per delivery."""

    def __init__(self, spark: SparkSession, folder: str, required: str):
        """``required`` is a DDL schema of the columns every file must have, each with a type in the same family."""
        self.spark = spark
        self.folder = folder
        self.required = StructType.fromDDL(required)
        self.ledger = SnapshotTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def load(self, deliveries: Mapping[int, str]) -> list[int]:
        """Ingest new or changed deliveries from a mapping of delivery ID to folder, and return their IDs.

        A delivery has changed if any file's path, size or modification time differs. It then replaces its previous
        version, even if it is now invalid. Deliveries that are omitted, or have no files left, remain unchanged.

        An entire delivery is rejected if any file lacks a required column, or has a column type that is incompatible
        with the required schema or with previously loaded deliveries. Its rows are written unchanged to a quarantine
        folder with a ``_reason.json``. A delivery rejected for a type mismatch is revalidated when a loaded delivery
        is replaced, since that may have resolved the conflict.
        """
        entries = self.entries()
        file_stats = {
            delivery_id: get_file_stats(self.spark, deliveries[delivery_id])
            for delivery_id in sorted(deliveries)
        }
        fingerprints = {
            delivery_id: _fingerprint(files)
            for delivery_id, files in file_stats.items()
            if files or delivery_id not in entries
        }
        pending_ids = _find_pending_deliveries(fingerprints, entries)
        if entries and not pending_ids:
            return pending_ids

        retained_entries = [
            entry
            for delivery_id, entry in entries.items()
            if delivery_id not in pending_ids
        ]
        schemas = [
            self.required,
            *(group.schema for group in _get_stored_file_groups(retained_entries)),
        ]
        known_families = {
            name: family
            for schema in schemas
            for name, family in _iter_type_families(schema)
        }
        writes = []
        for delivery_id in pending_ids:
            groups = group_files_by_schema(self.spark, list(file_stats[delivery_id]))
            validation, known_families = self._judge(groups, known_families)
            writes.append(
                partial(
                    self._store,
                    delivery_id,
                    groups,
                    validation,
                    fingerprints[delivery_id],
                )
            )
        new_entries = run_concurrently(self.spark, writes, _MAX_CONCURRENT_DELIVERIES)
        self.ledger.replace(
            create_small_df(
                self.spark, _LEDGER_SCHEMA, [*retained_entries, *new_entries]
            ).coalesce(1)
        )
        return pending_ids

    def entries(self, version: int | None = None) -> dict[int, LedgerEntry]:
        """Return the ledger entries at ``version`` (default: latest), keyed and sorted by delivery ID."""
        rows = (
            self.ledger.read(version).collect()
            if self.ledger.latest_version() >= 0
            else []
        )
        return {row.delivery: LedgerEntry(*row) for row in sorted(rows)}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the loaded rows with their ``delivery`` ID, as of a ledger version (default: latest).

        The result has every column from any loaded file, in its widest type, with nulls where a file lacked it.
        Column names are case-insensitive. Deliveries with the same schema share a single scan.
        """
        dfs = [
            group.read(self.spark)
            for group in _get_stored_file_groups(self.entries(version).values())
        ]
        return union_by_name(
            dfs
            or [
                create_small_df(
                    self.spark, f"{self.required.toDDL()}, {DELIVERY_COLUMN} int"
                )
            ]
        )

    def _store(
        self,
        delivery_id: int,
        groups: list[FileGroup],
        validation: ValidationResult,
        fingerprint: str,
    ) -> LedgerEntry:
        """Write a delivery to a new folder in the table or in quarantine, and return its ledger entry."""
        if not groups:
            return LedgerEntry(delivery_id, *validation, 0, None, None, fingerprint)
        dfs = [group.read(self.spark) for group in groups]
        folder_name = f"{delivery_id}-{uuid.uuid4().hex[:12]}"
        stored_schema = None
        if validation.status == LOADED:
            location = f"{self.folder}/rows/{folder_name}"
            delivery_df = union_by_name(dfs).withColumn(
                DELIVERY_COLUMN, lit(delivery_id)
            )
            delivery_df.write.parquet(location)
            stored_schema = delivery_df.schema.toNullable().json()
        else:
            location = f"{self.folder}/quarantine/{folder_name}"
            for index, df in enumerate(dfs):
                df.write.parquet(f"{location}/layout-{index}")
            write_text(
                self.spark, f"{location}/_reason.json", json.dumps(validation._asdict())
            )
        delivered_rows = union_by_name(df.select() for df in dfs).count()
        return LedgerEntry(
            delivery_id,
            *validation,
            delivered_rows,
            location,
            stored_schema,
            fingerprint,
        )

    def _judge(
        self, groups: list[FileGroup], known_families: dict[str, str]
    ) -> tuple[ValidationResult, dict[str, str]]:
        """Validate a delivery's schemas. Return the result and the column type families, updated only if valid."""
        merged_families = dict(known_families)
        for group in groups:
            families = dict(_iter_type_families(group.schema))
            for name in map(str.lower, self.required.names):
                if name not in families:
                    return (
                        ValidationResult(MISSING_COLUMN, name, group.files[0]),
                        known_families,
                    )
            for name, family in families.items():
                if (
                    name == DELIVERY_COLUMN
                    or merged_families.setdefault(name, family) != family
                ):
                    return (
                        ValidationResult(
                            RESERVED_COLUMN if name == DELIVERY_COLUMN else WRONG_TYPE,
                            name,
                            group.files[0],
                        ),
                        known_families,
                    )
        return ValidationResult(), merged_families


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[FileGroup]:
    """Group Parquet files by schema. Only footers are read, and a corrupt footer raises an error."""
    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_FOOTER_READERS) as pool:
        for file, footer_schema in zip(
            files, pool.map(partial(parquet_layout, spark), files)
        ):
            files_by_schema[footer_schema].append(file)
    return [
        FileGroup(spark.read.parquet(paths[0]).schema, paths)
        for paths in files_by_schema.values()
    ]


def _fingerprint(file_stats: Mapping[str, tuple[int, int]]) -> str:
    return hashlib.sha256(json.dumps(file_stats).encode()).hexdigest()


def _find_pending_deliveries(
    fingerprints: Mapping[int, str], entries: Mapping[int, LedgerEntry]
) -> list[int]:
    """Return the IDs of deliveries whose ledger entries are missing or may be stale."""
    existing = [
        entries[delivery_id] for delivery_id in fingerprints if delivery_id in entries
    ]
    unchanged = {
        entry for entry in existing if entry.fingerprint == fingerprints[entry.delivery]
    }
    revalidate_types = any(
        entry.status == LOADED and entry not in unchanged for entry in existing
    )
    up_to_date_ids = {
        entry.delivery
        for entry in unchanged
        if not (revalidate_types and entry.status == WRONG_TYPE)
    }
    return [
        delivery_id for delivery_id in fingerprints if delivery_id not in up_to_date_ids
    ]


def _get_stored_file_groups(entries: Iterable[LedgerEntry]) -> list[FileGroup]:
    folders_by_schema = defaultdict(list)
    for entry in entries:
        if entry.stored_schema:
            folders_by_schema[entry.stored_schema].append(entry.location)
    return [
        FileGroup(StructType.fromJson(json.loads(schema)), folders)
        for schema, folders in folders_by_schema.items()
    ]


def _iter_type_families(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the lowercase path and type family of every column and nested field."""
    if path:
        yield path, next(
            (
                name
                for name, types in _TYPE_FAMILIES.items()
                if isinstance(data_type, types)
            ),
            data_type.typeName(),
        )
    match data_type:
        case StructType():
            nested_types = {field.name.lower(): field.dataType for field in data_type}
        case ArrayType():
            nested_types = {"element": data_type.elementType}
        case MapType():
            nested_types = {"key": data_type.keyType, "value": data_type.valueType}
        case _:
            nested_types = {}
    for name, nested_type in nested_types.items():
        yield from _iter_type_families(nested_type, f"{path}.{name}" if path else name)
