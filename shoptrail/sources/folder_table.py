"""A folder-backed Parquet table with atomic, idempotent writes.

Overwriting Parquet in place loses the table if the job fails, and retried appends duplicate rows.
Instead, each change is written to a new `write=<id>` subfolder, and a small commit file then lists
the table's active subfolders and committed transactions. Assumes a single writer at a time.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import enforce_schema, empty_dataframe
from shoptrail.sources.files import Folder

# Appends are compacted into one subfolder once this many of similar size have accumulated.
JOIN_APPENDS_AT = 32
# Retention period for replaced subfolders, which running queries may still be reading.
GRACE_SECONDS = 3600
COMMITS_KEPT = 10


class TransactionId(NamedTuple):
    """Idempotency key for a write. `number` must be strictly increasing within a `source`."""

    source: str
    number: int = 0


@dataclass
class _Commit:
    version: int = 0
    # Maps each active subfolder to the number of appends it contains.
    pieces: dict[str, int] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    # Tombstones: subfolders that are no longer part of the table but may still use storage.
    replaced: list[str] = field(default_factory=list)

    def holds(self, txn: TransactionId | None) -> bool:
        return txn is not None and self.runs.get(txn.source, -1) >= txn.number


class FolderTable:
    """A table with a declared schema, optionally partitioned by the non-null date column `day`.

    With `combine`, which reduces rows to one per key, an append acts as an upsert whose cost is
    independent of the table size. Rows are merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self._combine = combine
        self._folder = Folder(spark, path)
        self._own_commits: list[str] = []
        # Maps each subfolder written by this instance to the time it was last active.
        self._own_writes: dict[str, float] = {}

    def create(self) -> "FolderTable":
        """Create an empty table if it does not exist."""
        if not self._folder.names("_commits"):
            self._publish(_Commit())
        return self

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only for `days`. Raise if the table is missing."""
        return self._combine(self._read(self._pieces(self._latest(), days)))

    def holds(self, txn: TransactionId | None) -> bool:
        """Return whether the transaction `txn` has already been committed."""
        return self._latest().holds(txn)

    def days_of(self, df: DataFrame) -> list[date] | None:
        """Return the distinct partition dates in `df`, or None if the table is unpartitioned."""
        if self.day is None:
            return None
        return [day for (day,) in df.select(self.day).distinct().collect()]

    def append(
        self, df: DataFrame, txn: TransactionId | None = None, rebalance: bool = True
    ) -> None:
        """Append rows. Disabling `rebalance` keeps their partitioning and avoids a shuffle."""
        base = self._latest()
        if not base.holds(txn):
            self._join_small_pieces(
                self._commit(base, self._write(df, rebalance), [], txn)
            )

    def replace(
        self,
        df: DataFrame,
        txn: TransactionId | None = None,
        days: Iterable[date] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions for `days`, with `df`."""
        base = self._latest()
        if not base.holds(txn):
            self._commit(base, self._write(df), self._pieces(base, days), txn)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        txn: TransactionId | None = None,
        days: Iterable[date] | None = None,
    ) -> None:
        """Upsert `df`, using `combine` to reduce the existing and new rows to one per key.

        Only the partitions for `days`, by default those present in `df`, are read and rewritten.
        """
        base = self._latest()
        if not base.holds(txn):
            affected_paths = self._pieces(
                base, self.days_of(df) if days is None else days
            )
            merged_df = combine(df.unionByName(self._read(affected_paths)))
            self._commit(base, self._write(merged_df), affected_paths, txn)

    def reclaim(self) -> list[str]:
        """Delete unreferenced data written by this instance, without waiting for active readers.

        Returns the paths of replaced subfolders left by earlier runs. The table no longer needs
        them, but a run only deletes its own data, so their cleanup is left to their owner.
        """
        commit, stale_paths = self._latest(), []
        for name in self._own_writes.keys() - {
            path.partition("/")[0] for path in commit.pieces
        }:
            self._folder.remove(name)
        for path in commit.replaced:
            if path.partition("/")[0] in self._own_writes:
                self._folder.remove(path)
            elif self._folder.holds(path):
                stale_paths.append(f"{self._folder.path}/{path}")
        return stale_paths

    def _latest(self) -> _Commit:
        commit_files = self._folder.names("_commits")
        if not commit_files:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return _Commit(
            **json.loads(self._folder.read_text(f"_commits/{commit_files[-1]}"))
        )

    def _pieces(self, commit: _Commit, days: Iterable[date] | None) -> list[str]:
        if days is None:
            return list(commit.pieces)
        partitions = {f"{self.day}={day}" for day in days}
        return [path for path in commit.pieces if path.partition("/")[2] in partitions]

    def _read(self, pieces: list[str]) -> DataFrame:
        if not pieces:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        full_paths = [f"{self._folder.path}/{path}" for path in pieces]
        return enforce_schema(reader.parquet(*full_paths), self.schema)

    def _commit(
        self,
        base: _Commit,
        added: list[str],
        replaced: list[str],
        txn: TransactionId | None,
        num_appends: int = 1,
    ) -> _Commit:
        deleted = self._release_unused([*base.pieces, *added])
        retained = {
            path: count for path, count in base.pieces.items() if path not in replaced
        }
        tombstones = [
            path for path in base.replaced if path.partition("/")[0] not in deleted
        ]
        commit = _Commit(
            version=base.version + 1,
            pieces=retained | dict.fromkeys(added, num_appends),
            runs=base.runs | ({txn.source: txn.number} if txn else {}),
            replaced=tombstones + replaced,
        )
        self._publish(commit)
        return commit

    def _write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        name = f"write=w{uuid.uuid4().hex}"
        partition_cols = [self.day] if self.day else []
        df = enforce_schema(df, self.schema)
        writer = (df.hint("rebalance", *partition_cols) if rebalance else df).write
        writer.partitionBy(*partition_cols).parquet(f"{self._folder.path}/{name}")
        self._own_writes[name] = time.monotonic()
        if self.day:
            return [
                f"{name}/{partition}"
                for partition in self._folder.names(name, f"{self.day}=")
            ]
        return [name]

    def _publish(self, commit: _Commit) -> None:
        name = f"_commits/{commit.version:012d}.json"
        self._folder.publish_text(name, json.dumps(asdict(commit)))
        self._own_commits.append(name)
        if len(self._own_commits) > COMMITS_KEPT:
            self._folder.remove(self._own_commits.pop(0))

    def _release_unused(self, active_paths: list[str]) -> set[str]:
        """Delete this instance's unused subfolders past the retention period; return their names."""
        now, deleted = time.monotonic(), set()
        active_writes = {path.partition("/")[0] for path in active_paths}
        for name, last_used in list(self._own_writes.items()):
            if name in active_writes:
                self._own_writes[name] = now
            elif now - last_used > GRACE_SECONDS:
                self._folder.remove(name)
                del self._own_writes[name]
                deleted.add(name)
        return deleted

    def _join_small_pieces(self, commit: _Commit) -> None:
        compaction_groups: dict[tuple[str, int], list[str]] = {}
        for path, num_appends in commit.pieces.items():
            compaction_groups.setdefault(
                (path.partition("/")[2], num_appends), []
            ).append(path)
        for (_, num_appends), paths in compaction_groups.items():
            if len(paths) >= JOIN_APPENDS_AT:
                compacted = self._write(self._combine(self._read(paths)))
                commit = self._commit(
                    commit, compacted, paths, None, num_appends * JOIN_APPENDS_AT
                )
