"""Crash-safe Parquet tables with atomic commits.

Each write goes to a new directory `commit=<number>.<mode>.<label>` and becomes visible only after
Spark writes its `_SUCCESS` marker. Nothing is overwritten or deleted, so readers always see the
latest complete snapshot. Concurrent writers to the same table are not supported.

Before each write, a numbered manifest records the commits that will make up the table if the write
succeeds. Readers find the latest manifest by binary search, and small commits are merged by tiered
compaction, so read and append overhead grows only logarithmically with the number of writes.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from schemaledger.distributed.joins import bloom_anti_join
from schemaledger.distributed.ordered import deduplicate_by_key
from schemaledger.distributed.scratch import LOW_DISK_WRITE_CONF, materialize_counted
from schemaledger.functions.times import date_of
from schemaledger.session import defaulting_to
from schemaledger.sources import files
from schemaledger.sources.schemas import get_column_names

DEFAULT_LABEL = "rows"


class Commit(NamedTuple):
    """A single table write, with mode `replace`, `append`, or `tier<n>` for compacted appends."""

    number: int
    mode: str
    label: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        """Parse a commit from the `commit=` segment of a path."""
        number, mode, label = path.rsplit("/commit=", 1)[1].split("/")[0].split(".", 2)
        return cls(int(number), mode, label)

    @property
    def tier(self) -> int | None:
        """The number of times these rows were compacted since the append; None for a replace."""
        if self.mode.startswith("tier"):
            return int(self.mode.removeprefix("tier"))
        return 0 if self.mode == "append" else None

    @property
    def folder(self) -> str:
        """The name of the commit's directory."""
        return f"commit={self.number:09d}.{self.mode}.{self.label}"


class CommitTable:
    """A table made up of the latest `replace` commit and all subsequent appends.

    `partition_by` maps partition columns in `schema` to the expressions that compute them. Files
    are sorted by `sort_by` so that filters on those columns benefit from data skipping.
    """

    # Number of commits in one tier that are compacted into a single commit in the next tier.
    COMMITS_PER_TIER = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = get_column_names(schema)
        self.partition_by = dict(partition_by or {})
        self.sort_by = sort_by

    def append(
        self, df: DataFrame, label: str = DEFAULT_LABEL, *, deal: bool = True
    ) -> DataFrame:
        """Append `df` and return the written rows.

        `deal=False` skips the rebalance on the partition columns, so each task writes its own rows.
        """
        written_df = self._write(df, "append", label, self.live_commits(), deal)
        self._tidy()
        return written_df

    def replace(self, df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        return self._write(df, "replace", label, [])

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self.scan(self.live_commits()).select(*self.columns)

    def written(self, label: str) -> DataFrame | None:
        """Return the rows committed under `label`, or None, so retries can skip completed steps.

        The rows remain available after compaction.
        """
        attempts = map(
            Commit.at, files.matching(self.spark, f"{self.folder}/_labels/{label}/*")
        )
        completed = list(filter(self._is_complete, attempts))
        return self.scan(completed[-1:]).select(*self.columns) if completed else None

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        self.replace(self.read())

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        return self._state(self._manifest_count())[0]

    def superseded(self) -> list[str]:
        """Return the commit paths that new readers no longer use, for retention cleanup."""
        live = self.live_commits()
        return [
            self.path(c)
            for c in self._attempts()
            if live and c < live[-1] and c not in live
        ]

    def path(self, commit: Commit) -> str:
        """Return the path of a commit's directory."""
        return f"{self.folder}/{commit.folder}"

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits and add a `commit_no` column."""
        if not commits:
            return self.spark.createDataFrame(
                [], f"{self.schema}, commit_no int"
            ).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, commit string")
        df = reader.option("basePath", self.folder).parquet(*map(self.path, commits))
        return df.selectExpr(
            *self.columns, "int(substring_index(commit, '.', 1)) AS commit_no"
        )

    def _attempts(self) -> list[Commit]:
        return sorted(
            map(Commit.at, files.matching(self.spark, f"{self.folder}/commit=*"))
        )

    def _is_complete(self, commit: Commit) -> bool:
        return files.exists(self.spark, f"{self.path(commit)}/_SUCCESS")

    def _manifest(self, index: int) -> str:
        return f"{self.folder}/_manifests/{index:09d}"

    def _manifest_count(self) -> int:
        def is_missing(index: int) -> bool:
            return not files.exists(self.spark, self._manifest(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def _state(self, manifest_count: int) -> tuple[list[Commit], int]:
        """Return the live commits and the highest commit number any attempt may have used."""
        for failure_count, index in enumerate(reversed(range(manifest_count))):
            manifest_text = files.read_text(self.spark, self._manifest(index))
            if manifest_text.endswith("\n"):
                live = [
                    Commit.at(f"/{folder}") for folder in manifest_text[:-1].split("/")
                ]
                if self._is_complete(live[-1]):
                    return live, live[-1].number + failure_count
        # No manifest describes a completed write, so fall back to listing the table directory.
        attempts = self._attempts()
        completed = list(filter(self._is_complete, attempts))
        base_number = max(
            (c.number for c in completed if c.mode == "replace"), default=0
        )
        live = [
            commit
            for commit in completed
            if commit.number >= base_number and not commit.tier
        ]
        return live, max((commit.number for commit in attempts), default=0)

    def _tidy(self) -> None:
        """Recursively compact the newest commits while they form a full tier."""
        live = self.live_commits()
        older = live[: -self.COMMITS_PER_TIER]
        newest = live[-self.COMMITS_PER_TIER :]
        tier = newest[-1].tier
        if [commit.tier for commit in newest] == [tier] * self.COMMITS_PER_TIER:
            self._write(
                self._merged(newest), f"tier{tier + 1}", newest[-1].label, older
            )
            self._tidy()

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self.scan(commits)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        retained_commits: Sequence[Commit],
        deal: bool = True,
    ) -> DataFrame:
        manifest_index = self._manifest_count()
        commit = Commit(self._state(manifest_index)[1] + 1, mode, label)
        manifest_text = "/".join(c.folder for c in [*retained_commits, commit])
        files.write_new(
            self.spark, self._manifest(manifest_index), f"{manifest_text}\n"
        )
        if label != DEFAULT_LABEL and not commit.tier:
            files.write_new(
                self.spark, f"{self.folder}/_labels/{label}/{commit.folder}", ""
            )
        df = df.withColumns(self.partition_by).select(*self.columns)
        if self.partition_by and deal:
            # Unlike repartition, rebalance splits skewed partitions across multiple tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with defaulting_to(df.sparkSession, LOW_DISK_WRITE_CONF):
            writer.partitionBy(*self.partition_by).parquet(self.path(commit))
        return self.scan([commit]).select(*self.columns)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Replace the table at `folder` with `df` and return the written rows."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return CommitTable(df.sparkSession, folder, schema).replace(df)


class MergeOnReadTable(CommitTable, ABC):
    """A keyed table where upserts are written as deltas and `combine` resolves each key on read.

    The table is compacted once the deltas approach the size of the base commit, so the amortized
    cost of an upsert is proportional to the batch size rather than the table size.
    """

    MIN_COMMITS_TO_COMPACT = 8

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Resolve rows from multiple commits, identified by `commit_no`, into one row per key."""

    def merge(self, df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
        """Upsert a batch that has one row per key and return the written batch."""
        return self.append(df, label)

    def read(self) -> DataFrame:
        live = self.live_commits()
        df = self.scan(live)
        return (self.combine(df) if len(live) > 1 else df).select(*self.columns)

    def _tidy(self) -> None:
        live = self.live_commits()
        if len(live) >= self.MIN_COMMITS_TO_COMPACT:
            base_size, *delta_sizes = (
                files.get_size_in_bytes(self.spark, self.path(c)) for c in live
            )
            if 2 * sum(delta_sizes) >= base_size:
                self.compact()
        super()._tidy()

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self.combine(self.scan(commits))


class ArchiveTable(CommitTable):
    """An append-only table, deduplicated by ID and partitioned by `event_date`.

    A duplicate has the same ID and timestamp as the original, so each batch is checked only against
    its own date partitions and ID range. This catches arbitrarily late duplicates without keeping
    state in memory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, id_column: str, time: str
    ):
        partition_by = {"event_date": date_of(time)}
        super().__init__(
            spark, folder, f"{schema}, event_date date", partition_by, [id_column]
        )
        self.id_column = id_column

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the deduplicated rows whose IDs are not yet archived. Scans `df` twice."""
        deduplicated_df = deduplicate_by_key(df, self.id_column)
        if not self.live_commits():
            return deduplicated_df
        return deduplicated_df.join(self._ids_near(df), self.id_column, "left_anti")

    def add(self, df: DataFrame) -> DataFrame:
        """Append and return the rows that are not yet archived. Scans `df` multiple times.

        A single range repartition on the ID both co-locates duplicates and sets the file layout.
        """
        key = self.id_column
        if self.live_commits():
            df = bloom_anti_join(df, *materialize_counted(self._ids_near(df)))
        return self.append(
            deduplicate_by_key(df.repartitionByRange(key), key), deal=False
        )

    def admit(self, df: DataFrame, label: str) -> DataFrame:
        """Append new rows like `add`, but return the same rows when retried with the same label."""
        committed_df = self.written(label)
        return (
            self.append(self.unseen(df), label)
            if committed_df is None
            else committed_df
        )

    def on(self, event_date: date) -> DataFrame:
        """Return the rows for one date, using partition pruning."""
        return self.read().filter(col("event_date") == event_date)

    def _ids_near(self, df: DataFrame) -> DataFrame:
        """Return the archived IDs within the date partitions and ID range of `df`."""
        key = self.id_column
        daily_bounds_df = df.groupBy(self.partition_by["event_date"].alias("day")).agg(
            F.min(key).alias("first"), F.max(key).alias("last")
        )
        min_id, max_id, dates = daily_bounds_df.agg(
            F.min("first"), F.max("last"), collect_list("day")
        ).first()
        in_batch_range = col("event_date").isin(dates) & col(key).between(
            min_id, max_id
        )
        return self.read().filter(in_batch_range).select(key)
