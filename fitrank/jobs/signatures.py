"""A persisted index synced with the store, so requests never re-tokenize or rehash students."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitrank.functions.tokens import token_code_set, token_set
from fitrank.functions.values import grade
from fitrank.operators.census import Census
from fitrank.operators.columns import with_column_once
from fitrank.operators.minhash import MinHash
from fitrank.plans.matching import Matcher, SignatureIndex
from fitrank.plans.scoring import MatchRules
from fitrank.sources.folders import Folder
from fitrank.sources.store import Store
from fitrank.sources.tables import KeyedTable
from fitrank.workspace import materialize

SETTINGS_FILE = "settings.json"

# A search reads the entries many times. Above this many changed rows, materialize the merged
# entries once up front, since merge-on-read would shuffle the whole index on every read.
MERGE_ON_READ_LIMIT = 5000

# Only the fields needed for matching, with no name or email. A student with no remaining tokens
# keeps an empty entry as a tombstone, so that a stale message can't restore them.
INDEX_ENTRY_SCHEMA = {
    "student_id": "bigint",
    "tokens": "array<string>",
    "gpa_d": "double",
    "studying_hours": "int",
    "last_offset": "bigint",
    "signature": "array<bigint>",
    "codes": "array<bigint>",
}


class SavedIndex:
    """The persisted index of one store: the `entries` table and the hash settings that built it."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._folder = Folder(spark, index_dir)
        self._table = KeyedTable(
            spark,
            f"{index_dir}/entries",
            INDEX_ENTRY_SCHEMA,
            ["student_id"],
            "last_offset",
            bucketed=False,
        )
        self._census: tuple[int, Census] | None = None
        settings_json = self._folder.text(SETTINGS_FILE)
        if settings_json is None:
            raise FileNotFoundError(f"No index was saved in {index_dir}")
        settings = json.loads(settings_json)
        self.hashing = settings and MinHash(**settings)

    @classmethod
    def create(
        cls, spark: SparkSession, index_dir: str, minhash: MinHash | None
    ) -> "SavedIndex":
        """Open the existing index as is, or create one (without signatures if `minhash` is None)."""
        folder = Folder(spark, index_dir)
        if folder.text(SETTINGS_FILE) is None:
            folder.add_text(SETTINGS_FILE, json.dumps(minhash and asdict(minhash)))
        return cls(spark, index_dir)

    def follow(self, store: Store) -> None:
        """Incrementally index the students changed by any writer since the last sync.

        Falls back to a full rebuild if the store was reloaded or keeps no change history.
        """
        revision = store.revision()
        synced_revision = self._followed()
        if revision is not None and revision == synced_revision:
            return
        changed_df = (
            None
            if None in (revision, synced_revision)
            else store.added_after(synced_revision)
        )
        tag = None if revision is None else str(revision)
        if changed_df is None:
            self._table.replace(
                self._entries_of(store.students(with_offsets=True)), tag
            )
        else:
            self._table.upsert(self._entries_of(changed_df), tag)

    def revision(self) -> int | None:
        return self._table.revision()

    def entries(self) -> DataFrame:
        """Return one row for each student who has tokens."""
        return self._table.read().filter("size(codes) > 0")

    def prepared(self) -> SignatureIndex:
        """Prepare the entries for a `Matcher`. `Census` statistics refresh only after compaction.

        Recomputing the statistics and the searches that follow share a single table scan.
        """
        # Capture the revision first, so that a concurrent commit is treated as not yet counted.
        revision = self.revision()
        profiles_df = self.entries().selectExpr(
            "student_id",
            "codes AS tokens",
            "gpa_d",
            "studying_hours",
            *(["signature"] if self.hashing else []),
        )
        base_commit, *delta_commits = self._table.commits()
        stats_are_stale = self._census is None or self._census[0] < base_commit.number
        if (
            stats_are_stale
            or sum(commit.rows for commit in delta_commits) > MERGE_ON_READ_LIMIT
        ):
            profiles_df = materialize(profiles_df)
        if stats_are_stale:
            self._census = revision, Census(profiles_df)
        stats_revision, stats = self._census
        uncounted_rows = sum(
            commit.rows for commit in delta_commits if commit.number > stats_revision
        )
        return SignatureIndex(
            profiles_df, self.hashing, stats.after_changes(uncounted_rows)
        )

    def _followed(self) -> int | None:
        """Return the last synced store revision, read from the commit tag that `follow` wrote."""
        tag = self._table.last_tag()
        return None if tag is None else int(tag)

    def _entries_of(self, students_df: DataFrame) -> DataFrame:
        tokenized_df = with_column_once(students_df, "spelled", token_set())
        tokenized_df = with_column_once(
            tokenized_df, "tokens", token_code_set("spelled")
        )
        return tokenized_df.select(
            "student_id",
            grade("gpa").alias("gpa_d"),
            "studying_hours",
            "last_offset",
            (self.hashing.signature() if self.hashing else lit(None)).alias(
                "signature"
            ),
            col("tokens").alias("codes"),
            col("spelled").alias("tokens"),
        )


class CurrentMatcher:
    """A callable that returns a matcher for the latest store state.

    The matcher is cached until the store or index changes. An unversioned store is read every call.
    """

    def __init__(
        self,
        store: Store,
        rules: MatchRules = MatchRules(),
        index: SavedIndex | None = None,
    ):
        self.store = store
        self.rules = rules
        self.index = index
        self._revisions, self._matcher = None, None

    def __call__(self) -> Matcher:
        revisions = [source.revision() for source in (self.store, self.index) if source]
        if None in revisions or revisions != self._revisions:
            signature_index = self.index and self.index.prepared()
            self._matcher = Matcher(self.store.students(), self.rules, signature_index)
            self._revisions = revisions
        return self._matcher


def save_index(
    store: Store, index_dir: str, minhash: MinHash = MinHash()
) -> SavedIndex:
    """Build the store's index, or update the one in `index_dir` using its saved settings."""
    index = SavedIndex.create(store.spark, index_dir, minhash)
    index.follow(store)
    return index
