"""Queries over the export, the topic backlog and the stored profiles."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs.load import merge_backlog
from fitrank.jobs.signatures import save_index
from fitrank.jobs.validate import validate_export
from fitrank.plans import export, messages, profiles
from fitrank.queries.dataset import Dataset
from fitrank.sources.folders import write_parquet


def clean_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the all-string export into typed profiles, dropping rows without a valid id."""
    return export.clean_export(Dataset(spark, folder).export())


def export_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, invalid and valid values per export column, quarantining the invalid ones."""
    dataset = Dataset(spark, folder)
    return validate_export(dataset.export(), dataset.work("output"))


def publish_batch_marks(spark: SparkSession, folder: str) -> DataFrame:
    """List the batches that a full republish would send, with the watermark each would save."""
    return export.batch_watermarks(Dataset(spark, folder).export())


def export_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile export and store, flagging differences that the id watermark keeps unpublished."""
    dataset = Dataset(spark, folder)
    return export.reconcile(dataset.export(), dataset.students(), dataset.mark())


def merge_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole topic into the store and report inserted, updated and unchanged students."""
    dataset = Dataset(spark, folder)
    return merge_backlog(dataset.topic(), dataset.writable_store())


def profile_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each profile's version history from the topic, as the store overwrites versions."""
    dataset = Dataset(spark, folder)
    return write_parquet(
        messages.version_history(dataset.topic().read()), dataset.work("history")
    )


def load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored profiles with a string id and a numeric GPA."""
    return Dataset(spark, folder).students().select(*profiles.loaded_columns())


def profile_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token set used to match each student."""
    tokenized = profiles.with_tokens(Dataset(spark, folder).students())
    return tokenized.selectExpr("student_id", "tokens", "size(tokens) AS token_count")


def hashed_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each student's tokens to the nonzero indices of a binary vector, with no vocabulary."""
    return profiles.hashed_features(Dataset(spark, folder).students())


def profile_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten MinHash values per student and save them with the hash settings."""
    dataset = Dataset(spark, folder)
    index = save_index(dataset.store(), dataset.work("index"))
    return index.entries().selectExpr(
        "student_id", "size(tokens) AS token_count", "signature"
    )
