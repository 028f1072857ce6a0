"""Schemas for all data read from or written to storage."""

Columns = dict[str, str]


def to_ddl(schema: Columns) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Unique row identifiers. Message offsets are excluded because messages can be redelivered.
ROW_ID_COLUMNS = ("line_no", "student_id", "opportunity_id", "request_id", "upload_id")

# JSON payload of a profile message. The CSV export has the same columns, all as strings.
PAYLOAD_SCHEMA: Columns = {
    "id": "bigint",
    "full_name": "string",
    "email": "string",
    "gender": "string",
    "address": "string",
    "birth_date": "string",
    "gpa": "string",
    "major": "string",
    "skills": "array<string>",
    "courses": "array<string>",
    "studying_hours": "int",
    "training": "int",
    "created_at": "string",
    "updated_at": "string",
}

# Profile fields persisted in the store. Gender, address and birth date are never written to it.
STORED_FIELDS: Columns = {
    "full_name": "string",
    "email": "string",
    "gpa": "string",
    "major": "string",
    "skills": "array<string>",
    "courses": "array<string>",
    "studying_hours": "int",
    "training": "int",
    "created_at": "date",
    "updated_at": "date",
}

STUDENT_SCHEMA: Columns = {"student_id": "bigint", **STORED_FIELDS}

MESSAGE_SCHEMA: Columns = {
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "msg_key": "string",
    "msg_value": "string",
}

# Requirement fields shared by opportunities, JSON requests and uploads.
REQUIREMENT_SCHEMA: Columns = {
    "skills": "array<string>",
    "courses": "array<string>",
    "major": "string",
    "min_gpa": "double",
    "min_similarity": "double",
    "training": "int",
    "studying_hours": "int",
}

OPPORTUNITY_SCHEMA: Columns = {
    "opportunity_id": "bigint",
    "posted_at": "timestamp_ntz",
    **REQUIREMENT_SCHEMA,
}

JSON_REQUEST_SCHEMA: Columns = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

UPLOAD_SCHEMA: Columns = {
    "upload_id": "bigint",
    "received_at": "timestamp_ntz",
    "file_name": "string",
    "file_bytes": "binary",
    **{f"form_{name}": "string" for name in REQUIREMENT_SCHEMA},
}

SHORTLIST_ENTRY_SCHEMA: Columns = {
    "student_id": "bigint",
    "match_rank": "int",
    "similarity": "double",
    "match_ratio": "double",
    "final_score": "double",
}

SHORTLIST_SCHEMA: Columns = {"opportunity_id": "bigint", **SHORTLIST_ENTRY_SCHEMA}
