"""Queries that parse requirements from opportunities, JSON bodies, forms and documents."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs.validate import validate_requests, validate_uploads
from fitrank.plans import asks, documents, requests
from fitrank.plans.duplicates import repeated_requirements
from fitrank.plans.scoring import MatchRules
from fitrank.queries.dataset import Dataset
from fitrank.sources.folders import write_parquet


def opportunity_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each opportunity's tokens (including duplicates), similarity threshold and status."""
    tokenized_df = asks.with_listed_tokens(
        Dataset(spark, folder).opportunities(), MatchRules()
    )
    return tokenized_df.selectExpr(
        "opportunity_id",
        "listed AS tokens",
        "size(listed) AS total_tokens",
        "size(array_distinct(listed)) AS distinct_tokens",
        "min_similarity",
        "status",
    )


def parse_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse JSON bodies into typed, validated requirements. Rejects are also saved separately."""
    data = Dataset(spark, folder)
    return validate_requests(data.requests(), data.work("output"))


def parse_form_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each upload's form fields into a typed requirement."""
    return requests.parse_forms(Dataset(spark, folder).uploads())


def extract_upload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract text from plain text, JSON and .docx uploads, with a status for every upload."""
    data = Dataset(spark, folder)
    return write_parquet(documents.extract_texts(data.uploads()), data.work("texts"))


def extract_pdf_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted text and status of every upload with a .pdf extension."""
    return _extract_texts_by_extension(Dataset(spark, folder), "pdf")


def extract_legacy_word_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted text and status of every upload with a .doc extension."""
    return _extract_texts_by_extension(Dataset(spark, folder), "doc")


def _extract_texts_by_extension(data: Dataset, extension: str) -> DataFrame:
    uploads_df = data.uploads().filter(documents.file_extension() == extension)
    return documents.extract_texts(uploads_df, [extension])


def infer_requirement_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Infer skills and courses from the bulleted sections of each readable posting."""
    postings_df = documents.extract_postings(Dataset(spark, folder).uploads())
    return postings_df.select(
        "upload_id", *_alias_columns(documents.infer_lists("doc_text"))
    )


def infer_requirement_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the major, minimum GPA, hours and training level from each readable posting."""
    postings_df = documents.extract_postings(Dataset(spark, folder).uploads())
    return postings_df.select(
        "upload_id", *_alias_columns(documents.infer_fields("doc_text"))
    )


def _alias_columns(columns: dict) -> list:
    return [column.alias(name) for name, column in columns.items()]


def resolve_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each upload's requirement from its JSON file, form fields or document text.

    Accepted and rejected uploads are also written to separate tables.
    """
    data = Dataset(spark, folder)
    return validate_uploads(data.uploads(), data.work("output")).drop("file_name")


def form_document_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploads whose form silently drops or contradicts the document's requirements."""
    return requests.form_conflicts(Dataset(spark, folder).uploads())


def repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Group equivalent requirements, which could share one response, across all three channels."""
    data = Dataset(spark, folder)
    requests_df = requests.union_request_channels(data.requests(), data.uploads())
    return repeated_requirements(data.opportunities(), requests_df)
