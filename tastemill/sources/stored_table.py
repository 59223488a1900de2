"""Parquet tables with atomic replace, append and upsert.

Each write goes to a new numbered subdirectory and is committed by a ``_SUCCESS`` marker, so an interrupted write has
no effect. A write may carry an idempotency tag, such as a streaming batch ID; a second write with the same tag is
ignored. A write fails if another writer has modified the table since it was read.

Compaction is tiered: by default, every 16 small commits are merged into one, every 16 of those are merged again, and
so on. After n writes, a reader opens about log n directories and each row has been rewritten about log n times.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.frames import literal_rows
from tastemill.operators.joins import HotKeys, filter_by_keys
from tastemill.sources import filesystem
from tastemill.sources.scratch import materialize

_WRITE_DIR_PATTERN = re.compile(
    r"write=(\d{10})-(full|part|merged(\d+)from(\d+))-?([\w-]*)"
)


class ConcurrentWriteError(RuntimeError):
    """Raised on a write conflict. The rejected write has no effect and can be retried after a fresh read."""


class _Commit(NamedTuple):
    """A commit covering versions ``first`` through ``number``, at compaction level ``level``."""

    number: int
    first: int
    level: int
    tag: str
    path: str


class AppendTable:
    """An appendable table. With ``sort_by``, filters on the first sort column skip files and pages."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str] = (),
        merge_every: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.sort_by = list(sort_by)
        self.merge_every = merge_every
        self._finished: set[_Commit] = set()
        self._own: set[str] = set()
        self._last_read: list[_Commit] | None = None

    def exists(self) -> bool:
        return bool(self._live_writes())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag was committed. A tag is retained only as long as its directory."""
        return self._tagged(tag) is not None

    def read(
        self, before: str = "", matching: DataFrame | Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit tagged ``before`` if that commit exists.

        ``matching`` filters the scan with a DataFrame of key values or a predicate on key columns.
        """
        commits = self._begin_read(before)
        if commits and isinstance(matching, DataFrame):
            matching = materialize(matching.distinct())
        return (
            self._rows_of(commits, matching)
            if commits
            else literal_rows(self.spark, [], self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        self._supersede(df, "full")
        self._last_read = None

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append rows and return them as stored."""
        if (commit := self._tagged(tag)) is None:
            # Compact before writing so that the latest tag stays visible if its batch is replayed.
            self._merge_small_writes()
            commit = self._write(df, "part", tag)
        self._last_read = None
        return self._scan([commit])

    def superseded(self) -> list[str]:
        """Return the subdirectories that new readers no longer use: replaced, compacted or interrupted writes.

        Those written by this instance are deleted at its next compaction. A retention job may remove the others.
        """
        live_commits = self._live_writes()
        latest_version = live_commits[-1].number if live_commits else 0
        return [
            commit.path
            for commit in self._writes()
            if commit.number < latest_version and commit not in live_commits
        ]

    def _begin_read(self, before: str) -> list[_Commit]:
        self._last_read = live_commits = self._live_writes()
        return live_commits[
            : next(
                (
                    i
                    for i, commit in enumerate(live_commits)
                    if before and commit.tag == before
                ),
                None,
            )
        ]

    def _rows_of(
        self, commits: list[_Commit], key_filter: DataFrame | Column | None = None
    ) -> DataFrame:
        return _apply_filter(self._scan(commits), key_filter)

    def _merge_small_writes(self) -> None:
        live_commits = self._live_writes()
        start, level = len(live_commits), 0
        # Compaction can cascade: the output of one level may fill up the next.
        while (
            n_at_level := sum(commit.level == level for commit in live_commits)
        ) + bool(level) >= self.merge_every:
            start, level = start - n_at_level, level + 1
        if level:
            self._supersede(
                self._rows_of(live_commits[start:]),
                f"merged{level}from{live_commits[start].first}",
            )

    def _supersede(self, df: DataFrame, kind: str) -> None:
        # Delete only directories superseded before this write, so in-flight readers get a full cycle to finish.
        expired_paths = (
            self._own.intersection(self.superseded()) if self._own else set()
        )
        self._write(
            (
                df.repartitionByRange(*self.sort_by)
                if self.sort_by
                else df.hint("rebalance")
            ),
            kind,
            "",
        )
        self._own -= expired_paths
        for path in expired_paths:
            filesystem.remove_own(*filesystem.resolve(self.spark, path))

    def _write(self, df: DataFrame, kind: str, tag: str) -> _Commit:
        version = max((commit.number for commit in self._writes()), default=0) + 1
        commit = self._parse(
            f"write={version:010d}-{kind}" + (f"-{tag}" if tag else "")
        )
        if commit is None:
            raise ValueError(
                f"A tag may hold only letters, digits, _ and -, not {tag!r}"
            )
        missing_columns = {
            name: F.lit(None) for name in self.schema.names if name not in df.columns
        }
        df = df.withColumns(missing_columns).select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(commit.path)
        self._own.add(commit.path)
        self._commit(commit)
        return commit

    def _commit(self, commit: _Commit) -> None:
        has_conflict = any(
            other.number >= commit.number and other != commit
            for other in self._writes()
        )
        if has_conflict or self._last_read not in (None, self._live_writes()):
            raise ConcurrentWriteError(f"Another job is writing to {self.path}")
        filesystem.write_text(self.spark, f"{commit.path}/_SUCCESS", "")
        self._finished.add(commit)
        if self._last_read is not None:
            self._last_read = [
                *(older for older in self._last_read if older.number < commit.first),
                commit,
            ]

    def _tagged(self, tag: str) -> _Commit | None:
        tagged_commits = (
            commit
            for commit in self._writes()
            if commit.tag == tag and self._is_finished(commit)
        )
        return next(tagged_commits, None) if tag else None

    def _is_finished(self, commit: _Commit) -> bool:
        if commit not in self._finished and filesystem.exists(
            self.spark, f"{commit.path}/_SUCCESS"
        ):
            self._finished.add(commit)
        return commit in self._finished

    def _writes(self) -> list[_Commit]:
        return list(
            filter(
                None, map(self._parse, filesystem.list_directory(self.spark, self.path))
            )
        )

    def _parse(self, dir_name: str) -> _Commit | None:
        if not (match := _WRITE_DIR_PATTERN.fullmatch(dir_name)):
            return None
        version, kind, level, first_version, tag = match.groups()
        first_version = 0 if kind == "full" else int(first_version or version)
        return _Commit(
            int(version), first_version, int(level or 0), tag, f"{self.path}/{dir_name}"
        )

    def _live_writes(self) -> list[_Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        live_commits: list[_Commit] = []
        for commit in reversed(self._writes()):
            if (
                not live_commits or commit.number < live_commits[0].first
            ) and self._is_finished(commit):
                live_commits.insert(0, commit)
        return live_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(commit.path for commit in commits)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table in which a newer row replaces all older rows with the same key. Sorted by key by default.

    With ``repeated_keys``, the first write and full replacements may contain duplicate keys, and reads handle key
    skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        repeated_keys: bool = False,
        merge_every: int = 16,
    ):
        super().__init__(spark, path, schema, sort_by or key, merge_every)
        self.key = list(key)
        self.repeated_keys = repeated_keys

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Insert or replace rows and return them as stored. Keys in ``df`` must be unique and non-null."""
        return self.append(df, tag)

    def read_derived(self, expr: Column, before: str = "") -> DataFrame:
        """Read each row's key and the aliased ``expr``. The projection is applied first to avoid shuffling wide rows."""
        commits = self._begin_read(before)
        columns = [*self.key, expr]
        if not commits:
            return literal_rows(self.spark, [], self.schema).select(columns)
        return self._rows_of(commits, columns=columns)

    def _rows_of(
        self,
        commits: list[_Commit],
        key_filter: DataFrame | Column | None = None,
        columns: Sequence[Column | str] = ("*",),
    ) -> DataFrame:
        snapshot = _apply_filter(self._scan(commits[:1]), key_filter).select(*columns)
        output_columns = snapshot.columns
        if commits[1:]:
            changes = self._scan(commits[1:]).select(
                *self.key, F.struct(*columns).alias("row"), "_metadata.file_path"
            )
            changes = _apply_filter(changes, key_filter)
            # Directory names start with the version number, so the greatest path holds the latest row.
            latest_changes = (
                changes.groupBy(self.key)
                .agg(F.max_by("row", "file_path").alias("row"))
                .select("row.*")
            )
            hot_keys = (
                HotKeys.of(snapshot, self.key)
                if self.repeated_keys
                else HotKeys(self.key, pieces=None)
            )
            snapshot = hot_keys.join(
                snapshot, changes.select(self.key), "left_anti"
            ).unionByName(latest_changes)
        return snapshot.select(output_columns)


def _apply_filter(df: DataFrame, key_filter: DataFrame | Column | None) -> DataFrame:
    if isinstance(key_filter, DataFrame):
        return filter_by_keys(df, key_filter)
    return df if key_filter is None else df.filter(key_filter)
