"""Named Parquet tables with atomic multi-table commits.

Plain Parquet supports neither merges nor overwrites during a read. Every write therefore goes to
a new directory under `<root>/data`. A small commit file under `<root>/commits` then lists the paths
of each changed table and, for unchanged tables, references the commit that lists theirs. Partial
writes from a failed job are never visible to readers. Files are never deleted, and only one
application may write to a lake at a time.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.operators.keyed import KeySet, drop_stale_rows
from creaseline.runtime import cached, run_concurrently, new_scratch_path
from creaseline.sources import catalog, filesystem, layout


class Lake:
    """A snapshot of the tables under `root` when opened, plus any commits made by this instance.

    Table names have the form `layer.name`. A lake also stores marks: small metadata values, such
    as a stream's last batch ID, that are committed atomically with the data they describe.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.Lock()
        self._version = 0
        self._state = {"tables": {}, "marks": {}}
        self._changed_in: dict[str, int] = {}
        if latest_commit_file := filesystem.find_last_file_name(
            spark, f"{self.root}/commits/*.json"
        ):
            self._open(int(latest_commit_file.removesuffix(".json")))

    @staticmethod
    def scratch(spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared directory, for one-off runs."""
        return Lake(spark, new_scratch_path(spark, "lake"))

    @staticmethod
    def existing(spark: SparkSession, root: str) -> "Lake":
        """Open an existing lake for reading. Raise `FileNotFoundError` if `root` has no commits."""
        if not (lake := Lake(spark, root))._version:
            raise FileNotFoundError(f"no lake in {root}")
        return lake

    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def mark(self, name: str) -> str | int | None:
        return self._state["marks"].get(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. The result remains valid after later commits."""
        if not self.has(name):
            raise LookupError(f"no table {name} in {self.root}")
        return layout.scan(self.spark, self._state["tables"][name])

    def find(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows matching `keys`. Files without a match are never shuffled."""
        df = self.read(name)
        keys = keys.narrowed_to(df)
        if keys.is_broadcast:
            return keys.matching(df)
        candidate_df, _ = layout.split_files_by_match(
            self.spark, self._state["tables"][name], layout.make_key_matcher(keys)
        )
        return df.limit(0) if candidate_df is None else keys.matching(candidate_df)

    def sql(self, query: str) -> DataFrame:
        """Run a query that names tables as `gold.dim_teams`, `gold_dim_teams` or `dim_teams`."""
        with catalog.layer_views(
            self.spark, catalog.find_referenced_tables(self._state["tables"], query)
        ):
            return catalog.sql_with_table_aliases(
                self.spark, query, self.tables(), self.read
            )

    def new_folder(self, name: str) -> str:
        return f"{self.root}/data/{name}/write={uuid.uuid4().hex}"

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes and commit them atomically if the block exits without an exception."""
        txn = Transaction(self)
        yield txn
        with self._lock:
            self._publish(txn.changes)

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently in a single transaction."""
        with self.transaction() as txn:
            writes = (partial(txn.replace, name, df) for name, df in tables.items())
            run_concurrently(self.spark, writes)

    def compact(self, name: str, buckets: catalog.BucketSpec | None = None) -> None:
        """Compact a table's small files, preserving its layout.

        With `buckets`, the table is bucketed instead and stays bucketed until it is replaced.
        Joins and aggregations on the bucket column then avoid shuffling it.
        """
        entry = self._state["tables"][name] | ({"buckets": buckets} if buckets else {})
        with self.transaction() as txn:
            txn._set(
                "tables",
                name,
                layout.compact_table(self.spark, entry, self.new_folder(name)),
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _open(self, version: int) -> None:
        @cache
        def read_commit(commit_version: int) -> dict:
            return json.loads(
                filesystem.read_text(self.spark, self._commit_path(commit_version))
            )

        entries = read_commit(version)["tables"].items()
        self._changed_in = {
            name: entry if isinstance(entry, int) else version
            for name, entry in entries
        }
        tables = {
            name: read_commit(table_version)["tables"][name]
            for name, table_version in self._changed_in.items()
        }
        self._state, self._version = read_commit(version) | {"tables": tables}, version

    def _publish(self, changes: dict) -> None:
        state = _apply_changes(self._state, changes)
        version = self._version + 1
        entries = {
            n: changes["tables"].get(n) or self._changed_in[n] for n in state["tables"]
        }
        commit_json = json.dumps(state | {"tables": entries})
        filesystem.create_text_file_atomically(
            self.spark, self._commit_path(version), commit_json
        )
        self._changed_in |= dict.fromkeys(changes["tables"], version)
        self._state, self._version = state, version


class Transaction(Lake):
    """A lake with uncommitted changes. It reads its own writes and can be passed to any job.

    Different tables may be written from different threads. Returned DataFrames read the added rows
    back from storage, so counting them only needs the Parquet footers.
    """

    def __init__(self, parent: Lake):
        self.spark = parent.spark
        self.root = parent.root
        self._state = parent._state
        self._lock = threading.Lock()
        self.changes = {"tables": {}, "marks": {}}

    def set_mark(self, name: str, value: str | int) -> None:
        self._set("marks", name, value)

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table without copying or modifying them."""
        self._set("tables", name, layout.build_manifest_entry(schema, [path]))

    def pin(self, name: str, source: str) -> None:
        """Create a zero-copy snapshot of the table `source` under `name`."""
        self._set("tables", name, self._state["tables"][source])

    def drop(self, name: str) -> None:
        self._set("tables", name, None)

    def replace(
        self, name: str, df: DataFrame, keys: list[str] | None = None
    ) -> DataFrame:
        """Overwrite the table. If `keys` is given, cluster the rows by those keys for later upserts."""
        self._set("tables", name, layout.write(df, self.new_folder(name), keys=keys))
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df`. Set `partition_by` to a string column to enable partition pruning on it."""
        new_entry = self._write(name, df, partition_by=partition_by)
        self._extend(name, new_entry)
        return layout.scan(self.spark, new_entry)

    def append_laid_out(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Append rows that are already clustered by `keys`, for later upserts on those keys."""
        self._extend(name, self._write(name, df, keys=keys, laid_out=True))

    def remove_keys(self, name: str, keys: KeySet) -> None:
        """Delete the rows matching `keys`, rewriting only the affected files."""
        keys = keys.narrowed_to(self.read(name))
        is_bucketed = "buckets" in self._state["tables"][name]
        select_retained = (
            keys.others if is_bucketed else partial(layout.exclude_keys, keys)
        )
        self._clear(
            name,
            layout.make_key_matcher(keys),
            select_retained,
            keys=keys.names,
            laid_out=True,
        )

    def remove(self, name: str, condition: Column) -> None:
        """Delete the rows matching `condition`, rewriting only the affected files."""
        is_retained = ~condition.eqNullSafe(True)
        self._clear(
            name, lambda df: df.filter(condition), lambda df: df.filter(is_retained)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: list[str],
        *,
        version: Sequence[str] = (),
        replaces: DataFrame | None = None,
        queue: str | None = None,
        size: int | None = None,
    ) -> DataFrame:
        """Upsert `df` on `keys`, replacing matching rows and leaving the rest unchanged.

        With `version`, a row only replaces one that sorts lower by those columns, so stale or
        replayed input is a no-op. `replaces` supplies the keys to delete when some are absent from
        `df`, such as a parent with no remaining child rows. The written rows are also added to the
        table `queue`, without copying, for incremental processing downstream.

        New rows are range-partitioned by key. The scan for replaced keys uses Parquet statistics to
        skip data outside their ranges, and only files with a match are rewritten.

        `df` is cached because it is read more than once. Large inputs should instead be file-backed
        and passed with their decoded `size`, which sets the partition count and disables caching.
        """
        with cached(df) if size is None else nullcontext():
            if version and self.has(name):
                newer_df = drop_stale_rows(df, self.read(name), keys, version)
                return self.upsert(
                    name, newer_df, keys, replaces=replaces, queue=queue, size=size
                )
            new_entry = self._write(name, df, keys=keys, size=size or 0)
        written_df = layout.scan(self.spark, new_entry)
        if self.has(name):
            self.remove_keys(
                name, KeySet.of(written_df if replaces is None else replaces, keys)
            )
        self._extend(name, new_entry)
        if queue:
            self._extend(
                queue,
                layout.build_manifest_entry(written_df.schema, new_entry["paths"]),
            )
        return written_df

    def _clear(
        self,
        name: str,
        select_deleted: Callable,
        select_retained: Callable,
        **layout_options,
    ) -> None:
        """Rewrite files with rows matching `select_deleted`, keeping only the `select_retained` rows."""
        entry = self._state["tables"][name]
        if "partitioned" in entry:
            raise ValueError(f"{name} is partitioned, so it can only be appended to")
        affected_df, unaffected_paths = layout.split_files_by_match(
            self.spark, entry, select_deleted
        )
        if affected_df is not None:
            self._set("tables", name, entry | {"paths": unaffected_paths})
            self._extend(
                name, self._write(name, select_retained(affected_df), **layout_options)
            )

    def _extend(self, name: str, new_entry: dict) -> None:
        entry = self._state["tables"].get(name, {})
        merged_paths = {
            n: entry.get(n, []) + new_entry[n]
            for n in ("paths", "partitioned")
            if n in new_entry
        }
        self._set("tables", name, new_entry | entry | merged_paths)

    def _write(self, name: str, df: DataFrame, **layout_options) -> dict:
        """Write `df` with the table's schema and bucketing. All table columns must be present."""
        if entry := self._state["tables"].get(name):
            schema = StructType.fromJson(entry["schema"])
            df = df.select(schema.names).to(schema)
            layout_options["buckets"] = entry.get("buckets")
        return layout.write(df, self.new_folder(name), **layout_options)

    def _set(self, section: str, name: str, value: object) -> None:
        with self._lock:
            self._publish({section: {name: value}})

    def _publish(self, changes: dict) -> None:
        self._state = _apply_changes(self._state, changes)
        for section, entries in changes.items():
            self.changes[section].update(entries)


def _apply_changes(state: dict, changes: dict) -> dict:
    """Return a copy of `state` with `changes` applied. A value of None removes the entry."""
    merged = {
        section: entries | changes.get(section, {})
        for section, entries in state.items()
    }
    return {
        section: {name: value for name, value in entries.items() if value is not None}
        for section, entries in merged.items()
    }
