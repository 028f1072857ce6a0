"""The streaming jobs over several batches, with a stop, a replayed batch and late messages."""

import os
from pathlib import Path

import pytest

from fitrank import schemas
from fitrank.jobs.signatures import CurrentMatcher, SavedIndex, save_index
from fitrank.queries.dataset import Dataset
from fitrank.sources import tables
from fitrank.sources.store import ParquetStore
from fitrank.sources.topic import FolderTopic
from fitrank.streaming import ingest, matching, monitors
from tests import quality
from tests.brute_force import Model
from tests.building import json_request, profile_message, write_table
from tests.comparing import assert_same_rows
from tests.running import run_queries, get_selected_names

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def arrivals(folder):
    """The model, and the parts in which each input arrives."""
    model = Model(folder)

    def cut(rows):
        return [
            rows[len(rows) * n // NUM_BATCHES : len(rows) * (n + 1) // NUM_BATCHES]
            for n in range(NUM_BATCHES)
        ]

    messages = cut(model.messages)
    redelivered = model.messages[::7]
    messages[-1] += redelivered
    # Every third message of the first two parts arrives with the other one.
    for place in range(0, len(messages[0]), 3):
        messages[0][place], messages[1][place] = messages[1][place], messages[0][place]
    model.messages = sorted(
        model.messages + redelivered, key=lambda row: row["msg_offset"]
    )
    return model, {
        "topic": (messages, schemas.MESSAGE_SCHEMA),
        "opportunities": (
            cut(list(model.opportunities.values())[::-1]),
            schemas.OPPORTUNITY_SCHEMA,
        ),
        "requests": (cut(model.requests), schemas.JSON_REQUEST_SCHEMA),
        "uploads": (cut(model.uploads[::-1]), schemas.UPLOAD_SCHEMA),
    }


class StreamHarness:
    """The folders of one job, whose inputs arrive part by part."""

    def __init__(self, spark, folder, root, inputs):
        self.spark = spark
        self.data = Dataset(spark, folder)
        self.root = root
        self.inputs = inputs
        self.topic = FolderTopic(spark, root / "topic", batch_limit=1)
        self.output = str(root / "output")
        self.progress = str(root / "progress")

    def arrive(self, part):
        for name, (parts, columns) in self.inputs.items():
            path = write_table(
                self.root / name / f"{part}.parquet", parts[part], columns
            )
            os.utime(path, (1000 + part, 1000 + part))

    def play(self, job, *inputs, **options):
        """Two batches; a stop before Spark has noted the second as done; its replay; a third."""
        self.arrive(0)
        self.arrive(1)
        job(*inputs, self.progress, **options).awaitTermination()
        commits = Path(self.progress) / "checkpoint" / "commits"
        for name in ("1", ".1.crc"):
            (commits / name).unlink()
        job(*inputs, self.progress, **options).awaitTermination()
        self.arrive(2)
        job(*inputs, self.progress, **options).awaitTermination()


def ingest_profile_stream(scene):
    store = scene.data.writable_store()
    scene.play(ingest.ingest_profiles, scene.topic, store)
    return store.students()


def parse_profile_messages(scene):
    scene.play(ingest.append_typed_messages, scene.topic, scene.output)
    return scene.spark.read.parquet(scene.output)


def message_dead_letters(scene):
    scene.play(ingest.keep_dead_letters, scene.topic, scene.output)
    return ingest.dead_letter_table(scene.spark, scene.output).read()


def stream_drop_resends(scene):
    scene.play(ingest.drop_resends, scene.topic, scene.output)
    return ingest.read_deduplicated_messages(scene.spark, scene.output)


def stream_hourly_traffic(scene):
    scene.play(monitors.track_hourly_traffic, scene.topic, scene.output)
    return monitors.hourly_traffic_table(scene.spark, scene.output).read()


def stream_stale_updates(scene):
    scene.play(
        monitors.flag_stale_updates, scene.topic, scene.data.students(), scene.output
    )
    return monitors.stale_update_table(scene.spark, scene.output).read()


def stream_token_supply(scene):
    scene.play(
        monitors.track_token_supply, scene.topic, scene.data.students(), scene.output
    )
    return monitors.read_token_supply(scene.spark, scene.output)


def stream_profile_alerts(scene):
    scene.play(
        matching.alert_on_profiles,
        scene.topic,
        scene.data.opportunities(),
        scene.output,
    )
    return matching.alert_table(scene.spark, scene.output).read()


def stream_request_matches(scene):
    folders = [str(scene.root / name) for name in ("requests", "uploads")]
    inputs = CurrentMatcher(scene.data.store()), *folders
    scene.play(matching.answer_requests, *inputs, scene.output, files_per_batch=1)
    answers = matching.answer_table(scene.spark, scene.output).read()
    refused = answers.filter("status NOT IN ('matched', 'no_match')")
    errors = matching.error_table(scene.spark, scene.output).read()
    assert_same_rows(errors.drop("error"), [row[:3] for row in refused.collect()])
    return answers


def stream_live_shortlists(scene):
    inputs = scene.topic, str(scene.root / "opportunities"), scene.data.writable_store()
    scene.play(
        matching.keep_shortlists_current, *inputs, scene.output, files_per_batch=1
    )
    return matching.read_live_shortlists(scene.spark, scene.output)


JOBS = {
    job.__name__: job
    for job in (
        stream_live_shortlists,
        stream_request_matches,
        stream_profile_alerts,
        stream_token_supply,
        stream_stale_updates,
        stream_hourly_traffic,
        stream_drop_resends,
        message_dead_letters,
        parse_profile_messages,
        ingest_profile_stream,
    )
}


@pytest.fixture(scope="module")
def played(spark, folder, arrivals, tmp_path_factory, request):
    def staged(job):
        root = tmp_path_factory.mktemp(job.__name__)
        return lambda session, data: job(
            StreamHarness(session, data, root, arrivals[1])
        )

    jobs = {name: staged(job) for name, job in JOBS.items()}
    # The jobs' tables are merged and cut into buckets as large ones would be.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "BUCKET_BYTES", 4000)
        patch.setattr(tables, "MOST_COMMITS", 3)
        return run_queries(spark, jobs, get_selected_names(request), folder)


@pytest.mark.parametrize("name", JOBS)
def test_batches_and_replays_change_nothing(name, played, arrivals):
    assert_same_rows(played(name), getattr(arrivals[0], name)())


def test_a_kept_index_equals_one_built_from_the_final_store(
    spark, folder, arrivals, tmp_path
):
    scene = StreamHarness(spark, folder, tmp_path, arrivals[1])
    store = scene.data.writable_store()
    scene.play(
        ingest.ingest_profiles,
        scene.topic,
        store,
        index=save_index(store, scene.output),
    )
    kept = SavedIndex(spark, scene.output).entries().collect()
    quality.stream_index_upkeep(arrivals[0], kept)
    assert_same_rows(save_index(store, str(tmp_path / "anew")).entries(), kept)


@pytest.mark.parametrize("together", [True, False])
def test_a_running_service_answers_from_the_current_store(spark, tmp_path, together):
    topic = FolderTopic(spark, tmp_path / "topic")
    store = ParquetStore(spark, tmp_path / "store")
    names = "requests", "uploads", "output", "progress"
    requests, uploads, output, progress = (str(tmp_path / name) for name in names)
    for name in ("topic", "store", "requests", "uploads"):
        (tmp_path / name).mkdir()
    if together:
        job = matching.serve
        inputs = (topic, requests, uploads, store)
    else:
        job = matching.answer_requests
        inputs = (CurrentMatcher(store), requests, uploads)
    service = job(*inputs, output, progress, every="50 milliseconds")

    def arrive(name, number, rows, columns):
        written = write_table(tmp_path / "staged.parquet", rows, columns)
        Path(written).rename(tmp_path / name / f"{number}.parquet")
        service.processAllAvailable()

    try:
        for number, holder in enumerate((1, 2)):
            profiles = [
                {"id": key, "skills": ["sql"] * (key == holder)} for key in (1, 2)
            ]
            sent = [
                profile_message(2 * number + place, profile)
                for place, profile in enumerate(profiles)
            ]
            arrive("topic", number, sent, schemas.MESSAGE_SCHEMA)
            if not together:
                writer = ParquetStore(spark, tmp_path / "store")
                ingest.ingest_profiles(
                    topic, writer, f"{progress}-ingest"
                ).awaitTermination()
            asked = [json_request(number, {"skills": ["sql"]})]
            arrive("requests", number, asked, schemas.JSON_REQUEST_SCHEMA)
    finally:
        service.stop()
    answers = matching.answer_table(spark, output).read()
    assert_same_rows(answers.select("source_id", "student_ids"), [(0, [1]), (1, [2])])


def test_a_replayed_batch_is_logged_once(spark, folder, arrivals, tmp_path):
    model, inputs = arrivals
    scene = StreamHarness(spark, folder, tmp_path, inputs)
    scene.play(monitors.audit_batches, scene.topic, scene.output)
    offsets = [row["msg_offset"] for row in model.messages]
    valid = len(model.valid)
    totals = (
        len(offsets),
        valid,
        len(offsets) - valid,
        offsets[0],
        offsets[-1],
        NUM_BATCHES,
    )
    assert_same_rows(monitors.audit_totals(spark, scene.output), [totals])


def test_a_consumer_from_the_latest_position_skips_only_the_first_backlog(
    spark, tmp_path
):
    topic = FolderTopic(spark, tmp_path / "topic")
    store = ParquetStore(spark, tmp_path / "store")
    backlog = [profile_message(1, {"id": 1}), profile_message(5, {"id": 2})]
    parts = [
        backlog,
        [*backlog, profile_message(6, {"id": 2})],
        [profile_message(7, "{")],
        [profile_message(9, {"id": 3})],
    ]
    for number, part in enumerate(parts):
        write_table(
            tmp_path / "topic" / f"{number}.parquet", part, schemas.MESSAGE_SCHEMA
        )
        query = ingest.ingest_profiles(
            topic, store, str(tmp_path / "progress"), begin="latest"
        )
        query.awaitTermination()
    assert_same_rows(store.read().select("student_id", "last_offset"), [(2, 6), (3, 9)])
    assert len(store.commits()) == 2
