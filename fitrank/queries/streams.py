"""Queries that run each streaming job until it has processed all input in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs import match
from fitrank.jobs.signatures import CurrentMatcher, SavedIndex, save_index
from fitrank.plans.documents import ALL_EXTENSIONS
from fitrank.queries.dataset import Dataset
from fitrank.queries.matching import EXAMPLE_REQUIREMENT
from fitrank.schemas import to_ddl
from fitrank.streaming import ingest, matching, monitors


def ingest_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every valid profile message into the store and return the current profiles."""
    data = Dataset(spark, folder)
    store = data.writable_store()
    ingest.ingest_profiles(
        data.topic(), store, data.work("progress")
    ).awaitTermination()
    return store.students()


def parse_profile_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every valid message into a typed profile, excluding the personal fields."""
    data = Dataset(spark, folder)
    table_path = data.work("profiles")
    ingest.append_typed_messages(
        data.topic(), table_path, data.work("progress")
    ).awaitTermination()
    return spark.read.schema(to_ddl(ingest.TYPED_MESSAGE_SCHEMA)).parquet(table_path)


def message_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages rejected during ingestion, each with its rejection reason."""
    data = Dataset(spark, folder)
    table_path = data.work("dead_letters")
    ingest.keep_dead_letters(
        data.topic(), table_path, data.work("progress")
    ).awaitTermination()
    return ingest.dead_letter_table(spark, table_path).read()


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate messages by payload, keeping the first occurrence."""
    data = Dataset(spark, folder)
    table_path = data.work("first_copies")
    ingest.drop_resends(
        data.topic(), table_path, data.work("progress")
    ).awaitTermination()
    return ingest.read_deduplicated_messages(spark, table_path)


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Report messages, rejects, active students and the most active student by hour sent."""
    data = Dataset(spark, folder)
    table_path = data.work("hourly")
    monitors.track_hourly_traffic(
        data.topic(), table_path, data.work("progress")
    ).awaitTermination()
    return monitors.hourly_traffic_table(spark, table_path).read()


def stream_stale_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that overwrite a student's profile with an older version."""
    data = Dataset(spark, folder)
    table_path = data.work("stale")
    query = monitors.flag_stale_updates(
        data.topic(), data.students(), table_path, data.work("progress")
    )
    query.awaitTermination()
    return monitors.stale_update_table(spark, table_path).read()


def stream_token_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Report students per token before and after the messages, along with gains and losses."""
    data = Dataset(spark, folder)
    table_path = data.work("supply")
    query = monitors.track_token_supply(
        data.topic(), data.students(), table_path, data.work("progress")
    )
    query.awaitTermination()
    return monitors.read_token_supply(spark, table_path)


def stream_request_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one match response for each JSON request and upload."""
    data = Dataset(spark, folder)
    output_path = data.work("output")
    inputs = (
        CurrentMatcher(data.store()),
        data.path("json_requests"),
        data.path("uploads"),
    )
    matching.answer_requests(
        *inputs, output_path, data.work("progress")
    ).awaitTermination()
    return matching.answer_table(spark, output_path).read()


def stream_profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per student and posted opportunity, for the first matching message."""
    data = Dataset(spark, folder)
    table_path = data.work("alerts")
    matching.alert_on_profiles(
        data.topic(), data.opportunities(), table_path, data.work("progress")
    ).awaitTermination()
    return matching.alert_table(spark, table_path).read()


def stream_live_shortlists(spark: SparkSession, folder: str) -> DataFrame:
    """Update shortlists from the profile and opportunity streams and return the final state."""
    data = Dataset(spark, folder)
    table_path = data.work("shortlists")
    inputs = data.topic(), data.path("opportunities"), data.writable_store()
    matching.keep_shortlists_current(
        *inputs, table_path, data.work("progress")
    ).awaitTermination()
    return matching.read_live_shortlists(spark, table_path)


def stream_index_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persisted MinHash index after applying every store upsert to it."""
    return _build_live_index(Dataset(spark, folder)).entries().drop("codes")


def serve_from_live_index(spark: SparkSession, folder: str) -> DataFrame:
    """Match the example requirement, JSON requests and uploads using the live MinHash index."""
    data = Dataset(spark, folder)
    _build_live_index(data)
    matcher = match.open_matcher(spark, data.work("store"), index=data.work("index"))
    paths = data.path("json_requests"), data.path("uploads"), data.work("output")
    responses_df = match.answer_all_channels(
        matcher, EXAMPLE_REQUIREMENT, *paths, ALL_EXTENSIONS
    )
    return responses_df.selectExpr(
        "channel",
        "source_id",
        "if(status IN ('matched', 'no_match'), 'ok', status) AS status",
        "shortlist.student_id AS student_ids",
        "shortlist.final_score AS final_scores",
    )


def _build_live_index(data: Dataset) -> SavedIndex:
    store = data.writable_store()
    index = save_index(store, data.work("index"))
    query = ingest.ingest_profiles(
        data.topic(), store, data.work("progress"), index=index
    )
    query.awaitTermination()
    return index
