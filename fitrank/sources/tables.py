"""Parquet tables with idempotent writes, so that a restarted job can safely replay a batch.

Every write atomically adds one directory, `commit=<number>`. Commits are immutable, so readers
never see a partial write, and an append with a recently committed tag is skipped. Each commit
includes a small manifest of the active commits, so the cost of an operation does not grow with the
table's history. A table supports one writer at a time.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from fitrank.operators.top_k import first_per_key
from fitrank.schemas import Columns, to_ddl
from fitrank.sources.folders import Folder

# The latest commits are compacted once this many are active.
MOST_COMMITS = 12

# Only a stream's last micro-batch is ever replayed, so few tags need to be retained.
MAX_RECENT_TAGS = 8

# Compaction hashes rows by key into buckets of about this size, so that lookups can prune buckets.
BUCKET_BYTES = 4 << 20
MAX_BUCKETS = 1 << 16

# Changes to this fraction of a large table are too big to broadcast, so merging shuffles all rows.
CHANGE_RATIO_THRESHOLD = 0.1

MANIFEST_FILE = "_manifest.json"


class Commit(NamedTuple):
    """Commit metadata. `kind` is `part` (append), `full` (overwrite) or `merged` (compaction)."""

    number: int
    kind: str
    tag: str | None
    rows: int
    size: int
    buckets: int


class Manifest(NamedTuple):
    """The active commits, and a snapshot of the active commits after each recent tagged write."""

    live: list[Commit]
    recent: list[list[Commit]]


class Table:
    """A table that supports appends, full overwrites and lookups by its `keys`."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.columns = columns
        self.keys = list(keys)
        self.folder = Folder(spark, path)
        self._known = Manifest([], [])

    def append(self, rows: DataFrame, tag: str | None = None) -> bool:
        """Append the rows. Skip and return False if there are none or `tag` is a recent repeat."""
        if self.has(tag):
            return False
        self.tidy()
        return self._write(rows, "part", self.commits(), tag)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        self._write(rows, "full", [], tag)

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table with `rows`, unless it already has commits."""
        if not self.commits():
            self.replace(rows)

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so that readers have nothing to merge."""
        self._merge_from(0)

    def tidy(self) -> None:
        """Compact if there are too many commits, or if a commit's buckets are far too large.

        Compaction is size-tiered: a commit is merged with later ones only once they total half its
        size, so a row is rewritten a logarithmic number of times.
        """
        active = self.commits()
        for index, commit in enumerate(active):
            newer_bytes = sum(other.size for other in active[index + 1 :])
            should_compact = len(active) >= MOST_COMMITS and (
                2 * newer_bytes >= commit.size or commit == active[-2]
            )
            if should_compact or self._buckets_for(commit.size) > 4 * commit.buckets:
                return self._merge_from(index)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return self._manifest().live

    def revision(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        active = self.commits()
        return active[-1].number if active else None

    def has(self, tag: str | None) -> bool:
        return bool(self._after(tag))

    def last_tag(self) -> str | None:
        snapshots = self._manifest().recent
        return snapshots[-1][-1].tag if snapshots else None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, or the snapshot preceding the write tagged `before`."""
        return self._rows(self._before(before))

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like `read`, but only for the keys in `keys_df`, which should be materialized."""
        commits, keys_df = (
            self._before(before),
            self._typed(keys_df, self.keys).distinct(),
        )
        max_buckets = max((commit.buckets for commit in commits), default=1)
        bucket_ids = None
        if max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        return (
            self._rows(commits, bucket_ids)
            .join(keys_df, self.keys, "semi")
            .select(*self.columns)
        )

    def written(self, tag: str) -> DataFrame:
        """Return the rows of the recent write with this tag."""
        return self._rows(self._after(tag)[-1:])

    def added_after(self, revision: int) -> DataFrame | None:
        """Return the rows appended after `revision`, or None if overwritten or archived since."""
        manifests = [
            self._read_manifest(n + 1) for n in range(revision, self.revision())
        ]
        if revision > self.revision() or any(
            not m or m.live[-1].kind == "full" for m in manifests
        ):
            return None
        return self._rows([m.live[-1] for m in manifests if m.live[-1].kind == "part"])

    def superseded(self) -> list[str]:
        """List the inactive commit directories. They may be archived once all jobs have ended."""
        active_dirs = {_folder(commit.number) for commit in self.commits()}
        commit_dirs = self.folder.names("commit=*")
        return [
            f"{self.folder.path}/{name}"
            for name in commit_dirs
            if name not in active_dirs
        ]

    def _manifest(self) -> Manifest:
        """Return the latest manifest. List the directory once, then only probe for new commits."""
        if self._known.live:
            commit_number = self._known.live[-1].number + 1
        else:
            commit_number = int(
                (self.folder.last("commit=*") or "0").removeprefix("commit=")
            )
        while manifest := self._read_manifest(commit_number):
            self._known, commit_number = manifest, commit_number + 1
        return self._known

    def _read_manifest(self, commit_number: int) -> Manifest | None:
        text = self.folder.text(f"{_folder(commit_number)}/{MANIFEST_FILE}")
        if text is None:
            return None
        active, *snapshots = (
            [Commit(*fields) for fields in snapshot] for snapshot in json.loads(text)
        )
        return Manifest(active, snapshots)

    def _after(self, tag: str | None) -> list[Commit]:
        return next(
            (
                snapshot
                for snapshot in self._manifest().recent
                if snapshot[-1].tag == tag
            ),
            [],
        )

    def _before(self, tag: str | None) -> list[Commit]:
        snapshot = self._after(tag)
        return snapshot[:-1] if snapshot else self.commits()

    def _rows(
        self, commits: list[Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        return self._scan(commits, buckets).drop("_commit")

    def _scan(self, commits: list[Commit], buckets: list[int] | None) -> DataFrame:
        paths = []
        for commit in commits:
            commit_dir, subdirs = _folder(commit.number), [""]
            if buckets is not None and commit.buckets > 1:
                bucket_glob = ",".join(
                    {str(bucket % commit.buckets) for bucket in buckets}
                )
                subdirs = (
                    self.folder.names(f"{commit_dir}/bucket={{{bucket_glob}}}")
                    if bucket_glob
                    else []
                )
            paths += [f"{self.folder.path}/{commit_dir}/{subdir}" for subdir in subdirs]
        columns = {**self.columns, "_commit": "bigint"}
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _typed(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return rows.selectExpr(
            *[f"CAST(`{n}` AS {self.columns[n]}) AS `{n}`" for n in names]
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(buckets))

    def _buckets_for(self, size: int) -> int:
        """Return a power-of-two bucket count, so bucket IDs map to smaller counts by modulo."""
        return (
            min(1 << (size // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
            if self.keys
            else 1
        )

    def _merge_from(self, place: int) -> None:
        active = self.commits()
        num_buckets = self._buckets_for(sum(commit.size for commit in active[place:]))
        self._write(
            self._rows(active[place:]), "merged", active[:place], buckets=num_buckets
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        base_commits: list[Commit],
        tag: str | None = None,
        buckets=1,
    ) -> bool:
        active, snapshots = self._manifest()
        if not active and (self.folder.is_file() or self.folder.last()):
            raise FileExistsError(f"{self.folder.path} holds other data")
        commit_number = active[-1].number + 1 if active else 0
        rows = self._typed(rows, list(self.columns)).selectExpr(
            "*", f"{commit_number}L AS _commit"
        )
        partition_cols = ["bucket"] if buckets > 1 else []
        if partition_cols:
            rows = rows.withColumn("bucket", self._bucket(buckets))
        if kind == "merged":
            rows = rows.hint("rebalance", *partition_cols)

        def write_commit(path: str) -> bool:
            observation = Observation()
            commit_dir = Folder(self.spark, path)
            rows.observe(observation, count("*").alias("rows")).write.parquet(
                path, partitionBy=partition_cols
            )
            snapshot = [
                *base_commits,
                Commit(
                    commit_number,
                    kind,
                    tag,
                    observation.get["rows"],
                    commit_dir.size(),
                    buckets,
                ),
            ]
            retained_snapshots = (
                [*snapshots, snapshot][-MAX_RECENT_TAGS:] if tag else snapshots
            )
            commit_dir.add_text(
                MANIFEST_FILE, json.dumps([snapshot, *retained_snapshots])
            )
            return kind != "part" or snapshot[-1].rows > 0

        return self.folder.add(_folder(commit_number), write_commit)


class KeyedTable(Table):
    """A merge-on-read table. Upserts write only their own rows; reads return the latest per key.

    The latest row is the one with the highest `version`, if the table has a version column, and
    otherwise the last one written. Tables that are only read in full can disable `bucketed`, which
    avoids rewriting large commits and allows large change sets to be merged in a single scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        version: str | None = None,
        bucketed: bool = True,
    ):
        super().__init__(spark, path, columns, keys)
        self.version, self.bucketed = version, bucketed
        self._versioned: tuple[Commit, bool] | None = None

    def upsert(self, rows: DataFrame, tag: str | None = None) -> bool:
        """Insert or replace whole rows. `rows` must have one row per key."""
        return self.append(rows, tag)

    def _buckets_for(self, size: int) -> int:
        return super()._buckets_for(size) if self.bucketed else 1

    def _rows(
        self, commits: list[Commit], buckets: list[int] | None = None
    ) -> DataFrame:
        base = self._scan(commits[:1], buckets)
        if len(commits) < 2:
            return base.drop("_commit")
        # The base commit is large, so anti-join it on the changed keys instead of deduplicating it.
        changes = self._scan(commits[1:], buckets)
        if len(commits) > 2:
            version_order = [desc_nulls_last(self.version)] if self.version else []
            changes = first_per_key(
                changes, self.keys, [*version_order, desc("_commit")]
            )
        if self.version and self._may_hold_versions(commits[0]):
            change_count = sum(commit.rows for commit in commits[1:])
            if (
                not self.bucketed
                and change_count >= CHANGE_RATIO_THRESHOLD * commits[0].rows
            ):
                return self._newer_of(base, changes)
            base_versions = base.select(
                *self.keys, col(self.version).alias("_held")
            ).dropna()
            is_current = isnull("_held") | (col(self.version) >= col("_held"))
            changes = (
                changes.join(base_versions, self.keys, "left")
                .filter(is_current)
                .drop("_held")
            )
        unchanged = base.join(changes.select(*self.keys), self.keys, "anti")
        return unchanged.unionByName(changes).select(*self.columns)

    def _newer_of(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge with a single full outer join, which scans and shuffles each side once."""
        old_version, new_version = (
            col(f"{side}.{self.version}") for side in ("old", "new")
        )
        should_replace = isnotnull("new._commit") & coalesce(
            new_version >= old_version, old_version.isNull()
        )
        # Bulk-loaded rows may have duplicate keys. A change replaces them all with a single row.
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(self.version)
        )
        numbered_base = base.withColumn("_copy", row_number).alias("old")
        joined = numbered_base.join(changes.alias("new"), self.keys, "full")

        def merge_column(name: str) -> Column:
            if name in self.keys:
                return col(name)
            return when(should_replace, col(f"new.{name}")).otherwise(
                col(f"old.{name}")
            )

        deduplicated = joined.filter(~should_replace | expr("coalesce(_copy, 1) = 1"))
        return deduplicated.select(
            *[merge_column(name).alias(name) for name in self.columns]
        )

    def _may_hold_versions(self, commit: Commit) -> bool:
        """Return whether the commit may have non-null versions. Only large commits are scanned.

        Bulk-loaded rows have no version, so changes replace them without a version-comparison join.
        """
        if commit.size <= BUCKET_BYTES:
            return True
        if self._versioned is None or self._versioned[0] != commit:
            versioned_rows = self._scan([commit], None).filter(
                col(self.version).isNotNull()
            )
            self._versioned = commit, not versioned_rows.isEmpty()
        return self._versioned[1]


def _folder(commit_number: int) -> str:
    return f"commit={commit_number:010d}"
