"""Plain partitioned Parquet tables with atomic commits.

Spark's partition overwrite can't empty a partition and leaves partial results after a crash.
Instead, Spark writes to a hidden staging folder, and :func:`publish` swaps its contents in::

    <table>/tenant_id=a/ingestion_date=2026-05-06/part-0.parquet     visible to any Parquet reader
    <table>/tenant_id=a/.retired-5f3a.ingestion_date=2026-05-06/     replaced data, hidden
    <table>/_table.json                                              table schema

There is no manifest of partitions or files, so a commit's cost depends only on what it changes.
A table supports one writer at a time, and a DataFrame stays valid until a commit replaces the
files it reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, datetime
from functools import cache
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from tenantlake.errors import ConcurrentWriteError, MissingDataError, SchemaError
from tenantlake.functions.columns import quote_identifier
from tenantlake.schemas import STORED_IN, STRING, columns, merge_schemas
from tenantlake.session import create_local_dataframe, writer
from tenantlake.sources.publish import publish, wait_for_pending_publish
from tenantlake.sources.storage import (
    StagingFolder,
    Folder,
    folder_name,
    parallel_map,
    escape_glob,
    partition_folder,
)

# Values of the leading partition columns; a scalar is treated as a one-element tuple.
Partitions = Iterable[Any]
ALL_PARTITIONS = ((),)

STATE_FILE = "_table.json"
_PENDING_FILE = "_pending.json"
_RETIRED_PREFIX = ".retired-"


class IdempotencyKey(NamedTuple):
    """Identifies a write so it commits only once: a run or stream, and its step or batch number."""

    writer: str
    number: int = 0


class Table:
    """A table in the lake folder ``home``. Given a ``schema``, it reads as empty until written.

    Rows are shuffled by partition before a write and sorted by ``sort_by`` within each file.
    Disable ``rebalance`` when the input files are already partitioned the same way.
    """

    def __init__(
        self,
        root: Folder,
        home: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
        on_publish: Callable[[], None] | None = None,
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.home = home
        self.partition_by = tuple(partition_by)
        self.rebalance = rebalance
        self.sort_by = sort_by
        self.on_publish = on_publish
        self._declared = schema or StructType()

    @property
    def path(self) -> str:
        """The fully qualified path of the table."""
        return self.root / self.home

    def state(self) -> tuple[str | None, StructType]:
        """Return the latest commit ID (None before the first commit) and the current schema."""
        wait_for_pending_publish(self.root, f"{self.home}/{_PENDING_FILE}")
        if not self.root.exists(f"{self.home}/{STATE_FILE}"):
            return None, self._declared
        metadata = json.loads(self.root.read_text(f"{self.home}/{STATE_FILE}"))
        return metadata["change"], StructType.fromJson(metadata["schema"])

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.state()[0] is not None

    def schema(self, partitions: Partitions = ALL_PARTITIONS) -> StructType:
        """Return the read schema for ``partitions``; empty if none is stored or declared."""
        return self.state()[1]

    def changed_at(self) -> datetime | None:
        """Return a file system timestamp after all current files and before any future ones."""
        return (
            self.root.modified_at(f"{self.home}/{STATE_FILE}")
            if self.exists()
            else None
        )

    def includes(self, once: IdempotencyKey | None) -> bool:
        """Return whether the write with the idempotency key ``once`` has been committed."""
        return (
            once is not None and self.exists() and self.root.exists(self.receipt(once))
        )

    def read(
        self,
        partitions: Partitions = ALL_PARTITIONS,
        schema: StructType | None = None,
        located: bool = False,
        modified_after: datetime | None = None,
    ) -> DataFrame:
        """Read ``partitions`` without listing any other partition.

        If ``located`` is true, add a ``STORED_IN`` column with each row's source file. With
        ``modified_after``, older files are skipped without being opened.
        """
        partitions = list(partitions)
        while True:
            state = self.state()
            locations = list(filter(self.root.exists, self.places(partitions)))
            df = self._scan(
                locations, schema or self.schema(partitions), located, modified_after
            )
            if self.state() == state:
                return df

    def read_files(self, files: Iterable[str], schema: StructType) -> DataFrame:
        """Read ``files``, given as table-relative paths."""
        return self._scan(list(map(self.place, files)), schema)

    def append(self, df: DataFrame, once: IdempotencyKey | None = None) -> Transaction:
        """Append ``df``, unless the idempotency key ``once`` has already been committed."""
        return self.replace(df, None, once)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = ALL_PARTITIONS,
        once: IdempotencyKey | None = None,
    ) -> Transaction:
        """Overwrite ``partitions`` with ``df``, emptying those for which it has no rows."""
        txn = Transaction(self, once)
        if not self.includes(once):
            txn.write(df, partitions)
            txn.publish()
        return txn

    def replace_apart(
        self,
        df: DataFrame,
        is_rejected: Column,
        quarantine: Table,
        quarantine_columns: Sequence[str],
        partitions: Partitions = ALL_PARTITIONS,
    ) -> None:
        """Like :meth:`replace`, but rows matching ``is_rejected`` replace those in ``quarantine``.

        Both tables must have the same partitioning. They share one write, so ``df`` is computed
        once without caching. Only the quarantine table exposes ``quarantine_columns``.
        """
        partitions = list(partitions)
        staging = StagingFolder(self.root, self.home)
        targets = {
            "true": (Transaction(quarantine), df.schema),
            "false": (Transaction(self), df.drop(*quarantine_columns).schema),
        }
        flagged_df = df.withColumn("_rejected", is_rejected.eqNullSafe(True))
        self.write_to(staging.name, flagged_df, "_rejected")
        for flag, (txn, schema) in targets.items():
            txn.adopt(f"{staging.name}/_rejected={flag}", schema, partitions)
            txn.publish()
        staging.discard()

    def drop(self, partitions: Partitions) -> None:
        """Drop ``partitions`` without reading or rewriting any rows."""
        txn = Transaction(self)
        txn.drop(partitions)
        txn.publish()

    def extend(
        self, schema: StructType, partitions: Partitions = ALL_PARTITIONS
    ) -> None:
        """Create the table or add its missing columns, which read as null for existing rows."""
        txn = Transaction(self)
        txn.declare(schema, self.folders(partitions))
        txn.publish()

    def unused_folders(self, tenants: Collection[str] | None = None) -> list[str]:
        """List retired and orphaned paths that can be deleted, for ``tenants`` (default: all)."""
        table_dirs = {self.home, *self.places(ALL_PARTITIONS)}
        patterns = [
            "*=*/" * n + f"{_RETIRED_PREFIX}*"
            for n in range(len(self.partition_by) + 1)
        ]
        paths = [
            f"{d}/{name}"
            for d in table_dirs
            for p in patterns
            for name in self.root.find(p, d)
        ]
        paths += [
            f"{self.home}/{name}" for name in self.root.find("_draft-*/*/*", self.home)
        ]
        tenant_dirs = self.folders(ALL_PARTITIONS if tenants is None else tenants)
        return sorted(
            self.root / p for p in paths if any(f"{d}/" in f"{p}/" for d in tenant_dirs)
        )

    def folders(self, partitions: Partitions) -> list[str]:
        """Return the table-relative paths of ``partitions``; an empty path means all of them."""
        specs = (spec if isinstance(spec, tuple) else (spec,) for spec in partitions)
        return sorted(
            {"/".join(map(partition_folder, self.partition_by, spec)) for spec in specs}
        )

    def places(self, partitions: Partitions) -> list[str]:
        """Return the lake-relative paths of ``partitions``, whether or not they exist."""
        return list(map(self.place, self.folders(partitions)))

    def place(self, path: str) -> str:
        """Convert a table-relative path to a lake-relative path."""
        return f"{self.home}/{path}".rstrip("/")

    def definitions(
        self, declared_schemas: dict[str, StructType]
    ) -> dict[str, StructType]:
        """Merge in the schemas declared per path and return the changed schemas by table folder."""
        current_schema = self.schema()
        merged_schema = merge_schemas(current_schema, *declared_schemas.values())
        return {self.home: merged_schema} if merged_schema != current_schema else {}

    def receipt(self, once: IdempotencyKey) -> str:
        """Return the path of the commit record for the idempotency key ``once``."""
        return f"{self.home}/_changes/{folder_name(once.writer)}.{once.number}"

    def write_to(
        self,
        folder: str,
        df: DataFrame,
        *leading_columns: str,
        carried: DataFrame | None = None,
    ) -> None:
        """Write ``df`` to ``folder`` using the table's partitioning and sort order.

        Rows ``carried`` over from the table's existing files are also written, without a shuffle.
        """
        partition_columns = [*leading_columns, *self.partition_by]
        if partition_columns and self.rebalance:
            # Rebalancing gives a small partition one file and splits a skewed one across tasks.
            df = df.hint("rebalance", *partition_columns)
        if carried is not None:
            df = df.unionByName(carried)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        writer(df).mode("append").partitionBy(*partition_columns).parquet(
            self.root / folder
        )

    def _scan(
        self,
        locations: Sequence[str],
        schema: StructType,
        located: bool = False,
        modified_after: datetime | None = None,
    ) -> DataFrame:
        if not schema:
            raise MissingDataError(f"no table at {self.path}")
        output_schema = columns(schema, **({STORED_IN: STRING} if located else {}))
        if not locations:
            return create_local_dataframe(self.spark, [], output_schema)
        base_path = "/".join(
            name for name in locations[0].split("/")[:2] if "=" not in name
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.root / base_path
        )
        df = reader.parquet(
            *(escape_glob(self.root / location) for location in locations)
        )
        if modified_after:
            modified_at = df.metadataColumn("_metadata").file_modification_time
            df = df.filter(modified_at > modified_after.replace(tzinfo=UTC))
        if located:
            path = df.metadataColumn("_metadata").file_path
            depth = len(self.partition_by) + 1
            df = df.withColumn(STORED_IN, substring_index(path, "/", -depth))
        # Spark writes empty strings to the null partition; string keys here are never null.
        return df.selectExpr(
            *(
                (
                    f"coalesce({quote_identifier(field.name)}, '') AS {quote_identifier(field.name)}"
                    if field.name in self.partition_by and field.dataType == STRING
                    else quote_identifier(field.name)
                )
                for field in output_schema
            )
        )


class Transaction:
    """Staged writes to a table, invisible to readers until :meth:`publish` commits them."""

    def __init__(self, table: Table, once: IdempotencyKey | None = None) -> None:
        self.table, self._root = table, table.root
        self._id, self._once = uuid.uuid4().hex[:16], once
        self._receipt = table.receipt(once or IdempotencyKey(self._id))
        self._base = table.state()
        self._draft = StagingFolder(table.root, table.home)
        self._added: dict[str, str] = {}
        self._retired: set[str] = set()
        self._declared: dict[str, StructType] = {}

    def write(
        self,
        df: DataFrame,
        overwrite_partitions: Partitions | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Stage ``df``, replacing the contents of ``overwrite_partitions`` if given.

        ``carried`` holds rows from :meth:`take_files` to write back unchanged.
        """
        self.table.write_to(f"{self._draft.name}/rows", df, carried=carried)
        self.adopt(f"{self._draft.name}/rows", df.schema, overwrite_partitions)

    def adopt(
        self,
        folder: str,
        schema: StructType,
        overwrite_partitions: Partitions | None = None,
    ) -> None:
        """Like :meth:`write`, but for files already written to ``folder``."""
        pattern = "*=*/" * len(self.table.partition_by) + "part-*"
        files = [
            name for name in self._root.find(pattern, folder) if name not in self._added
        ]
        self._added |= dict.fromkeys(files, folder)
        self.declare(schema, files)
        if overwrite_partitions is not None:
            overwrite_partitions = list(overwrite_partitions)
            allowed = set(self.table.folders(overwrite_partitions))
            if invalid_files := [
                name
                for name in files
                if allowed.isdisjoint(["", *_path_prefixes(name)])
            ]:
                raise SchemaError(
                    f"rows lie outside the partitions to replace, in {invalid_files[0]}"
                )
            self.declare(schema, allowed)
            self.drop(overwrite_partitions)

    def declare(self, schema: StructType, paths: Iterable[str] = ()) -> None:
        """Ensure that on commit the table exists with the columns of ``schema`` at ``paths``."""
        self._declared |= dict.fromkeys(
            {"", *(path.split("/")[0] for path in paths)}, schema
        )

    def drop(self, partitions: Partitions) -> None:
        """Mark all data in ``partitions`` for removal."""
        for path in filter(self._root.exists, self.table.places(partitions)):
            if self._root.exists(f"{path}/{STATE_FILE}"):
                self._retired.update(
                    f"{path}/{name}" for name in self._root.find("[^_.]*", path)
                )
            elif path != self.table.home:
                self._retired.add(path)

    def take_files(self, located: DataFrame, schema: StructType) -> DataFrame:
        """Mark the ``STORED_IN`` files of ``located`` for removal and return all their rows.

        The file names are collected to the driver, but they are only a subset of the file listing
        already used to plan the read.
        """
        file_rows = located.select(STORED_IN).dropna().distinct().collect()
        files = [unquote(name) for (name,) in file_rows]
        self._retired.update(map(self.table.place, files))
        return self.table.read_files(files, schema)

    def publish(self) -> None:
        """Commit the transaction unless it is empty.

        Raises ``ConcurrentWriteError`` if another writer has committed since it began.
        """
        table = self.table
        if table.state() != self._base:
            raise ConcurrentWriteError(
                f"{table.path} has changed since this write began"
            )
        schema_updates = table.definitions(self._declared)
        must_commit = self._declared and (self._once or self._base[0] is None)
        if self._added or self._retired or schema_updates or must_commit:
            old_state_moves, new_state_moves = self._states(
                {table.home: self._base[1]} | schema_updates
            )
            phases = [
                self._retirements() | old_state_moves,
                self._arrivals() | new_state_moves,
            ]
            publish(self._root, f"{table.home}/{_PENDING_FILE}", self._receipt, phases)
            if table.on_publish:
                table.on_publish()
        self._draft.discard()

    def added(self) -> DataFrame:
        """Return the rows this transaction added. Call only after :meth:`publish`."""
        return self.table.read_files(self._added, self.table.schema())

    def _retirements(self) -> dict[str, str]:
        """Map each removed path to a hidden sibling, so the data stays in its tenant's folder."""
        parts = {path: path.rpartition("/") for path in self._retired}
        return {
            path: f"{parent}/{_RETIRED_PREFIX}{self._id}.{name}"
            for path, (parent, _, name) in parts.items()
        }

    def _arrivals(self) -> dict[str, str]:
        """Plan the moves of staged files, each at the highest path level with a free target."""
        is_occupied = cache(
            lambda path: path not in self._retired and self._root.exists(path)
        )
        moves = {}
        for name, folder in self._added.items():
            prefix = next(
                p for p in _path_prefixes(name) if not is_occupied(self.table.place(p))
            )
            moves[f"{folder}/{prefix}"] = self.table.place(prefix)
        return moves

    def _states(
        self, schemas: dict[str, StructType]
    ) -> tuple[dict[str, str], dict[str, str]]:
        """Stage each folder's new state file and return the moves for the old and new files."""
        old_state_moves, new_state_moves = {}, {}

        def stage_state_file(entry: tuple[int, str]) -> None:
            index, table_dir = entry
            staged_path = f"{self._draft.name}/{index}.json"
            state_path = f"{table_dir}/{STATE_FILE}"
            state = {"change": self._id, "schema": schemas[table_dir].jsonValue()}
            self._root.write_text(staged_path, json.dumps(state))
            new_state_moves[staged_path] = state_path
            if self._root.exists(state_path):
                old_state_moves[state_path] = f"{self._receipt}.before-{index}"

        parallel_map(stage_state_file, enumerate(schemas))
        return old_state_moves, new_state_moves


def _path_prefixes(path: str) -> Iterable[str]:
    """Return every prefix of ``path``: ``a/b/c`` gives ``a``, ``a/b`` and ``a/b/c``."""
    return accumulate(path.split("/"), "{}/{}".format)
