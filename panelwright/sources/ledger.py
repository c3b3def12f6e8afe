"""Atomic outputs: each write goes to a new directory and is published by a commit marker.

Nothing is overwritten or deleted. A rerun supersedes earlier output with a newer commit, and an
interrupted write has no marker, so readers never see it. Concurrent writers are only safe if they
commit under different names.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelwright.operators.joins import lookup_join, null_safe_anti_join
from panelwright.sources import files

_ENTRY_PARTITION_COLUMN = "entry"
# Name of a compacted load: ``loads`` is the number of preceding loads it replaces, and ``tier`` is
# the number of times its rows have been compacted.
_COMPACTED_NAME_PATTERN = re.compile(r"compacted\.(?P<loads>\d+)\.(?P<tier>\d+)")
_ENTRY_NUMBER_WIDTH = 8


class CommitEntry(NamedTuple):
    """The name and directory of a committed output."""

    name: str
    path: str


@dataclass(frozen=True)
class Ledger:
    """A log of commits stored under ``folder`` as ``entry=00000001-<name>`` subdirectories."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[CommitEntry]:
        """Return the committed entries, oldest first."""
        entry_ids = files.list_dir(self.spark, f"{self.folder}/_committed")
        return [
            CommitEntry(entry_id.partition("-")[2], self._path(entry_id))
            for entry_id in entry_ids
        ]

    def find(self, name: str) -> CommitEntry | None:
        """Return the latest committed entry with this name, or ``None``."""
        return next(
            (entry for entry in reversed(self.entries()) if entry.name == name), None
        )

    def latest(self) -> CommitEntry:
        """Return the latest committed entry. Raise if there is none."""
        entries = self.entries()
        if not entries:
            raise FileNotFoundError(f"{self.folder} holds no complete output")
        return entries[-1]

    @contextmanager
    def commit(self, name: str = "output") -> Iterator[str]:
        """Yield a new output path, then write its commit marker unless the block raises."""
        if not re.fullmatch(r"[\w.+-]+", name, re.ASCII):
            raise ValueError(f"{name!r} cannot be part of a folder name")
        listing = files.list_dir(self.spark, self.folder)
        versions = [
            int(match[1])
            for n in listing
            if (match := re.match(rf"{_ENTRY_PARTITION_COLUMN}=(\d+)-", n))
        ]
        entry_id = f"{max(versions, default=0) + 1:0{_ENTRY_NUMBER_WIDTH}d}-{name}"
        yield self._path(entry_id)
        files.write_bytes(self.spark, f"{self.folder}/_committed/{entry_id}", b"")

    def _path(self, entry_id: str) -> str:
        return f"{self.folder}/{_ENTRY_PARTITION_COLUMN}={entry_id}"


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table in which each load is committed atomically.

    With ``sort_by``, files hold contiguous key ranges, so filters on those columns skip most files
    and a skewed key is spread across many.

    Compaction is tiered: whenever the last ``max_loads`` loads share a tier, they are merged into
    one load of the next tier. The number of directories to read and the write amplification
    therefore grow logarithmically with the number of loads.
    """

    ledger: Ledger
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compression: str = "snappy"
    max_loads: int = 16

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append a load and return it as read back. Appending a named load is idempotent."""
        entry = (name and self.ledger.find(name)) or self._write(df, name or "load")
        while len(recent_entries := self._live()[-self.max_loads :]) == self.max_loads:
            if _get_compaction_tier(recent_entries[0]) != _get_compaction_tier(
                recent_entries[-1]
            ):
                break
            self._merge(recent_entries)
        return self._scan([entry]).select(*self.schema.names)

    def append_unseen(
        self,
        df: DataFrame,
        on: Sequence[str],
        name: str | None = None,
        candidates_df: DataFrame | None = None,
    ) -> DataFrame:
        """Append only the rows that match no existing row on the join keys ``on``.

        Pass ``candidates_df`` to compare against a subset of the table instead of all of it. The
        subset must include every existing row that could match.
        """
        existing_df = self.read() if candidates_df is None else candidates_df
        return self.append(null_safe_anti_join(df, existing_df, on), name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read all loads, optionally filtered by ``predicate``, such as a partition filter."""
        return self._current(self._live(), predicate)

    def compact(self) -> None:
        """Rewrite the table as a single load, so readers no longer need earlier directories."""
        if live_entries := self._live():
            self._merge(live_entries)

    def _current(
        self, entries: Sequence[CommitEntry], predicate: Column | None = None
    ) -> DataFrame:
        return self._scan(entries, predicate).select(*self.schema.names)

    def _merge(self, entries: Sequence[CommitEntry]) -> None:
        self._write(
            self._current(entries),
            f"compacted.{len(entries)}.{_get_compaction_tier(entries[0]) + 1}",
        )

    def _live(self) -> list[CommitEntry]:
        live_entries: list[CommitEntry] = []
        for entry in self.ledger.entries():
            if match := _COMPACTED_NAME_PATTERN.fullmatch(entry.name):
                del live_entries[-int(match["loads"]) :]
            live_entries.append(entry)
        return live_entries

    def _write(self, df: DataFrame, name: str) -> CommitEntry:
        df = df.select(*self.schema.names)
        if self.sort_by:
            sort_cols = [*self.partition_by, *self.sort_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        with self.ledger.commit(name) as path:
            df.write.partitionBy(*self.partition_by).parquet(
                path, compression=self.compression
            )
        return CommitEntry(name, path)

    def _scan(
        self, entries: Sequence[CommitEntry], predicate: Column | None = None
    ) -> DataFrame:
        spark = self.ledger.spark
        schema = StructType(
            [*self.schema, StructField(_ENTRY_PARTITION_COLUMN, StringType())]
        )
        if not entries:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.ledger.folder)
        df = reader.parquet(*(entry.path for entry in entries))
        return df if predicate is None else df.filter(predicate)


def _get_compaction_tier(entry: CommitEntry) -> int:
    match = _COMPACTED_NAME_PATTERN.fullmatch(entry.name)
    return int(match["tier"]) if match else 0


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which a load replaces all earlier rows with the same ``keys``.

    Keys must not be null. Write cost depends only on the keys being upserted. Superseded rows are
    filtered out on read and dropped during compaction. A predicate passed to ``read`` must
    reference only key columns.
    """

    keys: Sequence[str]
    salt_by: str

    def read_with_replaced(self) -> DataFrame:
        """Read without dropping superseded rows. Cheaper for queries that they do not affect."""
        return super()._current(self._live())

    def _current(
        self, entries: Sequence[CommitEntry], predicate: Column | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest load that contains it."""
        version = F.substring(_ENTRY_PARTITION_COLUMN, 1, _ENTRY_NUMBER_WIDTH).cast(
            "int"
        )
        df = self._scan(entries, predicate).withColumn(_ENTRY_PARTITION_COLUMN, version)
        if len(entries) > 1:
            latest_df = df.groupBy(*self.keys).agg(
                F.max(_ENTRY_PARTITION_COLUMN).alias(_ENTRY_PARTITION_COLUMN)
            )
            df = lookup_join(
                df, latest_df, [*self.keys, _ENTRY_PARTITION_COLUMN], self.salt_by
            )
        return df.select(*self.schema.names)


def quarantine(df: DataFrame, folder: str, name: str | None = None) -> None:
    """Append deduplicated invalid rows to ``folder``. Read them with ``read_committed_loads``."""
    table = AppendTable(Ledger(df.sparkSession, folder), df.schema)
    table.append_unseen(df.distinct(), df.columns, name)


def read_committed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed loads in ``folder``, such as a quarantine, using the latest schema."""
    commit_log = Ledger(spark, folder)
    return AppendTable(
        commit_log, spark.read.parquet(commit_log.latest().path).schema
    ).read()
