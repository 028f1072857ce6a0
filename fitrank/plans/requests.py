"""Parse JSON bodies, forms and uploaded files into validated requirements.

Every request gets a `status`. Only `ok` requests are matched; the other rows are retained so that
every request gets a response. All transformations also support streaming DataFrames.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fitrank.functions.json_text import parse_json_object, json_type
from fitrank.functions.text import coalesce_text, split_items, clean_items, trimmed
from fitrank.functions.tokens import sorted_distinct, folded, normalized
from fitrank.functions.values import plain_decimal, whole_number
from fitrank.operators.columns import with_column_once
from fitrank.plans.documents import (
    DEFAULT_EXTENSIONS,
    infer_fields,
    infer_lists,
    extract_postings,
    with_text,
)
from fitrank.schemas import REQUIREMENT_SCHEMA, to_ddl

ERROR_MESSAGES = {
    "missing_file": "No file was sent.",
    "invalid_json": "The request is not one JSON object with fields of the right types.",
    "no_input": "Give skills, courses, a major or a training level.",
    "no_tokens": "Studying hours alone can't be matched. Add skills, courses, a major or training.",
}

# Maps each requirement column to its field name in a JSON request.
JSON_FIELD_NAMES = {
    "skills": "skills",
    "courses": "courses",
    "major": "major",
    "min_gpa": "minGpa",
    "min_similarity": "minSimilarity",
    "training": "training",
    "studying_hours": "studyingHours",
}

# Maps each column type to a regex of the accepted JSON types, using Spark's type names.
JSON_TYPES = {
    "array<string>": "ARRAY<(STRING|VOID)>",
    "string": "STRING",
    "double": "BIGINT|DOUBLE|DECIMAL.*",
    "int": "BIGINT",
}


def requirement_status(has_tokens: Column) -> Column:
    return (
        when(has_tokens, "ok")
        .when(isnotnull("studying_hours"), "no_tokens")
        .otherwise("no_input")
    )


def rejected(requirements: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the requirements that failed validation, each with a client-facing `error`."""
    messages = create_map(
        *[lit(text) for pair in ERROR_MESSAGES.items() for text in pair]
    )
    rejected_df = requirements.filter(col("status").isin(*ERROR_MESSAGES))
    return rejected_df.select(
        *passthrough_cols, "status", messages[col("status")].alias("error")
    )


def parse_json_requests(requests: DataFrame) -> DataFrame:
    """Replace `body` with a status and typed, cleaned fields, which are null for invalid bodies."""
    parsed = _with_json_requirement(requests, col("body"), "_requirement")
    passthrough_cols = [name for name in requests.columns if name != "body"]
    return _validate_requirements(
        parsed, passthrough_cols, when(isnull("_requirement"), "invalid_json")
    )


def form_fields() -> dict[str, Column]:
    """Return expressions that parse an upload's `form_` columns into typed requirement fields."""
    parsers = {
        "array<string>": split_items,
        "string": lambda text: coalesce_text(trimmed(text)),
        "double": plain_decimal,
        "int": whole_number,
    }
    return {
        name: parsers[dtype](f"form_{name}")
        for name, dtype in REQUIREMENT_SCHEMA.items()
    }


def parse_forms(uploads: DataFrame) -> DataFrame:
    forms = uploads.select("upload_id", _as_struct(form_fields()).alias("form"))
    return forms.select("upload_id", "form.*", _has_input("form").alias("has_input"))


def resolve_uploads(
    uploads: DataFrame, extensions: Collection[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Resolve the `origin`, status and requirement of each upload.

    A JSON file is parsed as the request. Otherwise a populated form takes precedence over the
    document, and a form with only thresholds is merged with the fields inferred from the document.
    Unreadable files and file types not in `extensions` are treated as empty text.
    """
    origin = (
        when(col("text_status") == "missing", None)
        .when(col("ending") == "json", "json")
        .when(_has_input("_form"), "form")
        .otherwise("document")
    )
    routed = with_column_once(
        with_text(uploads, extensions), "_form", _as_struct(form_fields())
    )
    routed = routed.withColumn("origin", origin)
    routed = _with_json_requirement(
        routed, expr("if(origin = 'json', doc_text, NULL)"), "_json"
    )

    inferred = infer_lists("doc_text") | infer_fields("doc_text")
    inferred["min_gpa"] = coalesce("_form.min_gpa", inferred["min_gpa"])
    inferred["min_similarity"] = col("_form.min_similarity")
    requirement = (
        when(col("origin") == "json", col("_json"))
        .when(col("origin") == "form", col("_form"))
        .when(col("origin") == "document", _as_struct(inferred))
    )
    error_status = expr(
        "CASE WHEN origin IS NULL THEN 'missing_file'"
        " WHEN _requirement IS NULL THEN 'invalid_json' END"
    )
    resolved = with_column_once(routed, "_requirement", requirement)
    return _validate_requirements(
        resolved, ["upload_id", "received_at", "file_name", "origin"], error_status
    )


def form_conflicts(
    uploads: DataFrame, extensions: Collection[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Return the uploads whose populated form overrides values inferred from their document.

    The form replaces the whole requirement, so `lost_fields` lists the document fields left blank
    in the form. `changed_fields` lists those that differ, ignoring case, padding and order.
    """
    forms = with_column_once(uploads, "_form", _as_struct(form_fields()))
    populated = forms.filter(_has_input("_form"))
    inferred = infer_lists("doc_text") | infer_fields("doc_text")
    doc_struct = struct(*[value.alias(name) for name, value in inferred.items()])
    comparison_df = with_column_once(
        extract_postings(populated, extensions), "_stated", doc_struct
    )
    lost_fields, changed_fields = [], []
    for name in inferred:
        form_value, doc_value = (
            _normalize_field(source, name) for source in ("_form", "_stated")
        )
        lost_fields.append(when(form_value.isNull() & doc_value.isNotNull(), name))
        changed_fields.append(when(form_value != doc_value, name))
    return comparison_df.select(
        "upload_id",
        sort_array(array_compact(array(*lost_fields))).alias("lost_fields"),
        sort_array(array_compact(array(*changed_fields))).alias("changed_fields"),
    ).filter("size(lost_fields) > 0 OR size(changed_fields) > 0")


def union_request_channels(
    requests: DataFrame,
    uploads: DataFrame,
    extensions: Collection[str] = DEFAULT_EXTENSIONS,
) -> DataFrame:
    """Union JSON requests and uploads into one table, keyed by `channel` and `source_id`."""
    common_cols = ["received_at", "status", *REQUIREMENT_SCHEMA]
    json_df = parse_json_requests(requests).selectExpr(
        "'json_request' AS channel", "request_id AS source_id", *common_cols
    )
    upload_df = resolve_uploads(uploads, extensions).selectExpr(
        "'upload' AS channel", "upload_id AS source_id", *common_cols
    )
    return json_df.unionByName(upload_df)


def _as_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*[fields[name].alias(name) for name in REQUIREMENT_SCHEMA])


def _normalize_field(struct_col: str, name: str) -> Column:
    """Normalize a requirement field as matching does, returning null if it is empty or missing."""
    value = col(f"{struct_col}.{name}")
    dtype = REQUIREMENT_SCHEMA[name]
    if dtype == "array<string>":
        return when(size(value) > 0, sorted_distinct(transform(value, folded)))
    return normalized(value) if dtype == "string" else value


def _has_tokens_sql(struct_col: str) -> str:
    return (
        f"size({struct_col}.skills) > 0 OR size({struct_col}.courses) > 0"
        f" OR {struct_col}.major != '' OR {struct_col}.training IS NOT NULL"
    )


def _has_input(struct_col: str) -> Column:
    return expr(
        f"{_has_tokens_sql(struct_col)} OR {struct_col}.studying_hours IS NOT NULL"
    )


def _validate_requirements(
    df: DataFrame, passthrough_cols: list[str], error_status: Column
) -> DataFrame:
    flattened = df.select("*", "_requirement.*")
    status = coalesce(
        error_status, requirement_status(expr(_has_tokens_sql("_requirement")))
    )
    return flattened.select(
        *passthrough_cols, status.alias("status"), *REQUIREMENT_SCHEMA
    )


def _with_json_requirement(
    df: DataFrame, json_text: Column, output_col: str
) -> DataFrame:
    """Add a requirement struct parsed from JSON text, or null if the request is invalid.

    Fields are read as variants, because the typed reader would coerce `12` to the major "12".
    """
    schema = to_ddl({json_name: "variant" for json_name in JSON_FIELD_NAMES.values()})
    is_valid, fields = isnotnull("_body"), {}
    for column, dtype in REQUIREMENT_SCHEMA.items():
        raw_value = col(f"_body.{JSON_FIELD_NAMES[column]}")
        value = raw_value.try_cast(dtype)
        actual_type = json_type(raw_value)
        type_matches = actual_type.rlike(f"^({JSON_TYPES[dtype]})$") & value.isNotNull()
        if dtype == "array<string>":
            type_matches &= forall(value, isnotnull)
            value = clean_items(value)
        elif dtype == "string":
            value = coalesce_text(trimmed(value))
        is_valid &= (actual_type == "VOID") | type_matches
        fields[column] = value
    parsed = with_column_once(df, "_body", parse_json_object(json_text, schema))
    return with_column_once(
        parsed, output_col, when(is_valid, _as_struct(fields))
    ).drop("_body")
