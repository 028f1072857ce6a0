"""Jobs that load data into the student store."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs.match import shortlist_opportunities
from fitrank.jobs.publish import publish_export
from fitrank.operators.balanced_join import balanced_join
from fitrank.plans.messages import (
    deduplicate_by_offset,
    latest_profiles,
    merge_report,
    parse_messages,
)
from fitrank.plans.scoring import MatchRules
from fitrank.sources.store import ParquetStore, open_store
from fitrank.sources.topic import Topic
from fitrank.streaming.ingest import ingest_profiles
from fitrank.workspace import materialize


def load_export(
    spark: SparkSession,
    export_path: str,
    topic: Topic,
    store: str,
    checkpoint_dir: str,
    *,
    pause_seconds: float = 0,
    single_lines: bool = False,
) -> DataFrame:
    """Publish the export's new rows, ingest them into the store, and return all stored students.

    Both stages checkpoint to `checkpoint_dir`, the publisher in its `mark` table. An interrupted
    run is therefore resumed by the next one, and reruns are idempotent.
    """
    options = {"pause_seconds": pause_seconds, "single_lines": single_lines}
    publish_export(spark, export_path, f"{checkpoint_dir}/mark", topic, **options)
    target_store = open_store(spark, store)
    ingest_profiles(
        topic, target_store, f"{checkpoint_dir}/consumer"
    ).awaitTermination()
    return target_store.students()


def load_and_shortlist(
    spark: SparkSession,
    export_path: str,
    topic: Topic,
    store: str,
    opportunities_path: str,
    output: str,
    checkpoint_dir: str,
    rules: MatchRules = MatchRules(),
    single_lines: bool = False,
) -> DataFrame:
    """Publish, ingest and shortlist in one run. Return the shortlists with student names."""
    students_df = load_export(
        spark, export_path, topic, store, checkpoint_dir, single_lines=single_lines
    )
    shortlists_df = shortlist_opportunities(
        spark, store, opportunities_path, output, rules
    )
    names_df = students_df.select("student_id", "full_name")
    joined_df = balanced_join(names_df, shortlists_df, ["student_id"])
    return joined_df.select(*shortlists_df.columns, "full_name")


def merge_backlog(topic: Topic, store: ParquetStore) -> DataFrame:
    """Upsert the whole topic into the store in one batch, and return a per-student merge report."""
    latest_df = materialize(
        latest_profiles(deduplicate_by_offset(parse_messages(topic.read())))
    )
    report_df = merge_report(latest_df, store.read())
    if store.upsert(latest_df):
        store.compact()
    return report_df
