"""Extract text from uploaded files and parse requirements from free text."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    when,
)

from fitrank.functions.text import coalesce_text, trimmed, uniform_lines
from fitrank.functions.values import plain_decimal, whole_number
from fitrank.operators.columns import with_column_once
from fitrank.sources.documents import READERS, document_text

PLAIN_TEXT_EXTENSIONS = ("txt", "json")
DEFAULT_EXTENSIONS = (*PLAIN_TEXT_EXTENSIONS, "docx")
ALL_EXTENSIONS = (*PLAIN_TEXT_EXTENSIONS, *READERS)

# Regex fragments for parsing postings: section headings in order of precedence, the section body,
# bullet characters, and scalar field labels.
HEADING_PATTERNS = {
    "skills": (r"Required\s*Skills", "Skills"),
    "courses": (r"Relevant\s*Courses", "Courses"),
}
SECTION_PATTERN = r"\s*:\s*\n(.*?)(?:\n\s*\w[^\n]{0,40}\s*:\s*\n|\z)"
BULLET_CHARS = "-*•–—"
LABEL_PATTERNS = {
    "major": "Major",
    "min_gpa": r"Min(?:imum)?\s*GPA",
    "studying_hours": r"Studying\s*Hours",
    "training": r"Training(?:\s*Level)?",
}


def file_extension() -> Column:
    return lower(regexp_extract("file_name", r"\.([A-Za-z]+)\z", 1))


def with_text(
    uploads: DataFrame, extensions: Collection[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Add each file's extension (`ending`), `doc_text` and `text_status`.

    The status is `missing`, `unsupported` (not in `extensions`), `unreadable` or `read`. The text
    is empty unless the status is `read`. Only binary formats are parsed in Python.
    """
    extension = col("ending")
    is_binary = extension.isin([ext for ext in extensions if ext in READERS])
    raw_text = when(
        extension.isin([ext for ext in extensions if ext in PLAIN_TEXT_EXTENSIONS]),
        make_valid_utf8(col("file_bytes").cast("string")),
    ).otherwise(document_text(extension, when(is_binary, col("file_bytes"))))
    status = (
        when(expr("file_name IS NULL OR file_bytes IS NULL"), "missing")
        .when(~extension.isin(*extensions), "unsupported")
        .when(isnull("doc_text"), "unreadable")
        .otherwise("read")
    )
    with_extension = uploads.withColumn("ending", file_extension())
    return (
        with_column_once(with_extension, "doc_text", uniform_lines(raw_text))
        .withColumns({"text_status": status, "doc_text": coalesce_text("doc_text")})
        .drop("file_bytes")
    )


def extract_texts(
    uploads: DataFrame, extensions: Collection[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    texts = with_text(uploads, extensions)
    return texts.select("upload_id", col("text_status").alias("status"), "doc_text")


def extract_postings(
    uploads: DataFrame, extensions: Collection[str] = DEFAULT_EXTENSIONS
) -> DataFrame:
    """Return the readable free-text (non-JSON) uploads."""
    return with_text(uploads, extensions).filter(
        "text_status = 'read' AND ending != 'json'"
    )


def infer_lists(text_col: str) -> dict[str, Column]:
    """Extract `skills` and `courses` from the bullets under their headings, dropping exact duplicates."""
    # Match a line with a bullet character followed by non-blank text, and capture the trimmed text.
    bullet_pattern = lit(rf"(?dm)^[^\S\n]*+[{BULLET_CHARS}][^\S\n]*+(\S(?:.*\S)?)")

    def extract_bullets(heading: str) -> Column:
        return regexp_extract_all(
            regexp_extract(text_col, f"(?is){heading}{SECTION_PATTERN}", 1),
            bullet_pattern,
        )

    return {
        name: array_distinct(concat(*map(extract_bullets, headings)))
        for name, headings in HEADING_PATTERNS.items()
    }


def infer_fields(text_col: str) -> dict[str, Column]:
    """Extract each scalar field from the first match of its label and value pattern."""

    def extract_field(name: str, value_pattern: str) -> Column:
        return regexp_extract(
            text_col, rf"(?i){LABEL_PATTERNS[name]}\s*[:-]\s*({value_pattern})", 1
        )

    return {
        "major": trimmed(extract_field("major", r"\S[^\n]*")),
        "min_gpa": plain_decimal(extract_field("min_gpa", r"\d+(?:\.\d+)?")),
        "studying_hours": whole_number(extract_field("studying_hours", r"\d+")),
        "training": whole_number(extract_field("training", r"\d+")),
    }
