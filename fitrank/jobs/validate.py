"""Validate input data without running matching, and quarantine invalid records.

Each job writes new tables to its output folder and returns a result covering all input rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from fitrank.plans.documents import DEFAULT_EXTENSIONS
from fitrank.plans.export import find_invalid_cells, field_quality
from fitrank.plans.requests import parse_json_requests, rejected, resolve_uploads
from fitrank.sources.folders import Folder, write_parquet
from fitrank.workspace import materialize


def validate_export(export_df: DataFrame, output_dir: str) -> DataFrame:
    """Write cells that would be lost in conversion to `bad_cells` and count them per column."""
    return field_quality(
        export_df,
        write_parquet(find_invalid_cells(export_df), f"{output_dir}/bad_cells"),
    )


def validate_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Split JSON requests into the `accepted` and `rejected` tables."""
    return _write_validation_results(
        parse_json_requests(requests).drop("received_at"), output_dir, "request_id"
    )


def validate_uploads(
    uploads: DataFrame,
    output_dir: str,
    extensions: Collection[str] = DEFAULT_EXTENSIONS,
) -> DataFrame:
    """Split uploaded requirements into the `accepted` and `rejected` tables."""
    resolved = resolve_uploads(uploads, extensions).drop("received_at")
    return _write_validation_results(
        resolved, output_dir, "upload_id", "file_name", "origin"
    )


def _write_validation_results(
    requirements: DataFrame, output_dir: str, *id_cols: str
) -> DataFrame:
    requirements = materialize(requirements)
    Folder(requirements.sparkSession, output_dir).add_together(
        {
            "accepted": requirements.filter("status = 'ok'").write.parquet,
            "rejected": rejected(requirements, *id_cols).write.parquet,
        }
    )
    return requirements
