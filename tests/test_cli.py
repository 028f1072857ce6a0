"""End-to-end tests for each CLI command, using a synthetic export and synthetic postings."""

import json

import pytest

from fitrank import cli
from fitrank.jobs.match import shortlist_table
from fitrank.schemas import (
    JSON_REQUEST_SCHEMA,
    OPPORTUNITY_SCHEMA,
    STUDENT_SCHEMA,
    UPLOAD_SCHEMA,
)
from fitrank.sources.store import ParquetStore
from tests.building import json_request, opportunity, student, upload, write_table

EXPORT_CSV = """id,full_name,skills
1,Ada,"[""SQL"",""R""]"
2,Bo,['Welding']
"""

STREAMING_COMMANDS = [
    name for name, (_, options) in cli.COMMANDS.items() if "every" in options
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that sets each required path option to `tmp_path / <option name>`."""
    (tmp_path / "export").write_text(EXPORT_CSV)
    write_table(tmp_path / "students", [student(3, ["sql", "r"])], STUDENT_SCHEMA)
    write_table(
        tmp_path / "opportunities", [opportunity(7, ["r", "sql"])], OPPORTUNITY_SCHEMA
    )
    write_table(
        tmp_path / "requests",
        [json_request(1, {"skills": ["welding"]})],
        JSON_REQUEST_SCHEMA,
    )
    write_table(
        tmp_path / "uploads", [upload(1, "a.txt", "Skills:\n- Welding")], UPLOAD_SCHEMA
    )

    def run_command(name, *extra_args):
        required = [
            key for key in cli.COMMANDS[name][1] if "default" not in cli.OPTIONS[key]
        ]
        path_args = [f"--{key}={tmp_path / key}" for key in required if key != "name"]
        cli.main([name, *path_args, *map(str, extra_args)])

    return run_command


def shortlisted(spark, output_path):
    return sorted(
        row.student_id for row in shortlist_table(spark, output_path).read().collect()
    )


def test_pipeline_stages_run_individually(spark, run, tmp_path, capsys):
    run("seed-store")
    run("publish", "--pause", 0)
    run("ingest")
    run("compact-store")
    assert (
        capsys.readouterr().out.split()
        == ParquetStore(spark, tmp_path / "store").superseded()
    )
    run("index", "--output", tmp_path / "index")
    run("match", "--index", tmp_path / "index")
    assert shortlisted(spark, tmp_path / "output") == [1, 3]


def test_full_pipeline_then_match_one(spark, run, tmp_path, capsys):
    run("run")
    assert shortlisted(spark, tmp_path / "output") == [1]
    run("match-one", "--skills", "sql", "--min-similarity", 0.5)
    assert json.loads(capsys.readouterr().out)["full_name"] == "Ada"
    with pytest.raises(SystemExit, match="Give skills"):
        run("match-one", "--min-gpa", 3)


def test_requests_use_index_updated_by_ingestion(spark, run, tmp_path, capsys):
    index_args = "--index", tmp_path / "index"
    run("seed-store")
    run("publish", "--single-lines")
    run("ingest", *index_args)
    run("match-one", "--skills", "welding", "--hash-tables", 4, *index_args)
    assert json.loads(capsys.readouterr().out)["full_name"] == "Bo"
    for source in ("requests", "uploads"):
        run(f"answer-{source}", *index_args, "--output", tmp_path / f"to {source}")
        (response,) = spark.read.json(
            str(tmp_path / f"to {source}" / "responses")
        ).collect()
        assert [row.full_name for row in response.students] == ["Bo"]


def test_refresh_reports_shortlist_changes(spark, run, tmp_path):
    run("seed-store")
    run("match")
    run("load")
    run("refresh")
    changes = spark.read.parquet(str(tmp_path / "changes")).select(
        "student_id", "change_type"
    )
    assert dict(changes.collect()) == {1: "entered", 3: "moved"}
    assert shortlisted(spark, tmp_path / "output") == [1, 3]


@pytest.mark.parametrize("source", ["requests", "uploads", "files"])
def test_answer_commands_write_responses(spark, run, tmp_path, source):
    run("load")
    if source == "files":
        (tmp_path / "files").mkdir()
        (tmp_path / "files" / "job.TXT").write_text("Skills:\n* welding")
        run("answer-uploads", "--uploads", tmp_path / "files", "--loose-files")
    else:
        run(f"answer-{source}")
    (response,) = spark.read.json(str(tmp_path / "output" / "responses")).collect()
    assert [row.full_name for row in response.students] == ["Bo"]


@pytest.mark.parametrize("name", STREAMING_COMMANDS)
def test_streaming_commands_process_backlog_and_exit(run, tmp_path, name):
    run("seed-store")
    run("publish")
    run(name)
    assert (tmp_path / "progress" / "checkpoint" / "commits" / "0").exists()


def test_validation_and_merge_commands(spark, run, tmp_path):
    (tmp_path / "export").write_text(EXPORT_CSV + "3,Cy,no list\n")
    run("publish")
    for name in ("merge", "check-export", "check-requests", "check-uploads"):
        run(name, "--output", tmp_path / name)

    def read_column(table, column):
        return [
            row[column] for row in spark.read.parquet(str(tmp_path / table)).collect()
        ]

    assert read_column("merge", "action") == ["inserted"] * 3
    assert read_column("check-export/bad_cells", "cell") == ["no list"]
    assert read_column("check-requests/accepted", "skills") == [["welding"]]
    assert read_column("check-uploads/accepted", "skills") == [["Welding"]]
    assert read_column("check-uploads/rejected", "error") == []


def test_query_command_writes_results(spark, run, tmp_path, folder):
    run("query", "--name", "export_field_quality", "--data", folder)
    assert spark.read.parquet(str(tmp_path / "output")).count() == 8
