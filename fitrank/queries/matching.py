"""Queries that build shortlists in each supported output format."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.jobs import match
from fitrank.jobs.signatures import save_index
from fitrank.plans import approximate, history, matching, placement, responses
from fitrank.plans.documents import ALL_EXTENSIONS
from fitrank.plans.scoring import MatchRules
from fitrank.queries.dataset import Dataset
from fitrank.streaming.ingest import ingest_profiles

EXAMPLE_REQUIREMENT = matching.Requirement(
    skills=("Teamwork", " database DESIGN "),
    major="Computer Science",
    training=1,
    min_gpa=2.5,
    studying_hours=90,
    min_similarity=0.15,
)


def match_opportunities(
    spark: SparkSession, folder: str, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the top students for each opportunity, ten by default."""
    dataset = Dataset(spark, folder)
    return match.shortlist_opportunities(
        spark,
        dataset.path("students"),
        dataset.path("opportunities"),
        dataset.work("output"),
        rules,
    )


def match_opportunities_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Build shortlists from candidates found with ten MinHash tables. Scores are still exact."""
    return match_opportunities(
        spark, folder, MatchRules(hash_tables=approximate.HASH_TABLES)
    )


def match_from_saved_index(spark: SparkSession, folder: str) -> DataFrame:
    """Save the student signature index, then shortlist from it without rereading the store."""
    dataset = Dataset(spark, folder)
    save_index(dataset.store(), dataset.work("index"))
    paths = (
        dataset.path("students"),
        dataset.path("opportunities"),
        dataset.work("output"),
    )
    return match.shortlist_opportunities(spark, *paths, index=dataset.work("index"))


def match_one_opportunity(
    spark: SparkSession,
    folder: str,
    requirement: matching.Requirement = EXAMPLE_REQUIREMENT,
) -> DataFrame:
    """Return the full profiles and scores of the top ten students for one requirement."""
    return match.answer_requirement(
        spark, Dataset(spark, folder).path("students"), requirement
    )


def match_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each JSON request's matched students, or a status explaining why there are none."""
    dataset = Dataset(spark, folder)
    shortlists = match.answer_json_requests(
        spark,
        dataset.path("json_requests"),
        dataset.path("students"),
        dataset.work("output"),
    )
    return responses.answer_rows(shortlists, "request_id")


def match_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match results for each upload, treating PDF and binary Word files as empty."""
    dataset = Dataset(spark, folder)
    shortlists = match.answer_uploads(
        spark, dataset.path("uploads"), dataset.path("students"), dataset.work("output")
    )
    return responses.answer_rows(shortlists, "upload_id", "origin")


def match_uploads_of_all_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match results for each upload, also reading PDF and binary Word files."""
    dataset = Dataset(spark, folder)
    shortlists = match.answer_uploads(
        spark,
        dataset.path("uploads"),
        dataset.path("students"),
        dataset.work("output"),
        endings=ALL_EXTENSIONS,
    )
    return responses.answer_rows(shortlists, "upload_id", "origin")


def eligible_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score every eligible opportunity-student pair, with no candidate or shortlist limit."""
    dataset = Dataset(spark, folder)
    return dataset.matcher().eligible_pairs(dataset.opportunities())


def match_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortlists as client-facing student records, and also write them as JSON."""
    dataset = Dataset(spark, folder)
    shortlists = match.write_responses(
        dataset.matcher(),
        dataset.opportunities(),
        dataset.work("output"),
        "opportunity_id",
    )
    return responses.build_response_rows(shortlists, "opportunity_id")


def match_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortlists as dashboard result cards."""
    dataset = Dataset(spark, folder)
    return responses.build_cards(dataset.matcher(), dataset.opportunities())


def match_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared, missing and extra tokens of each shortlisted student."""
    dataset = Dataset(spark, folder)
    return responses.build_explanations(dataset.matcher(), dataset.opportunities())


def match_without_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Shortlist with minimums applied first, flagging students the candidate limit would drop."""
    dataset = Dataset(spark, folder)
    return matching.match_without_cap(dataset.matcher(), dataset.opportunities())


def opportunities_for_student(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten opportunities for each student."""
    dataset = Dataset(spark, folder)
    return matching.opportunities_for_students(
        dataset.matcher(), dataset.opportunities()
    )


def shortlist_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Save shortlists, refresh after ingesting the topic, and list who entered, left or moved."""
    dataset = Dataset(spark, folder)
    store = dataset.writable_store()
    paths = store.folder.path, dataset.path("opportunities"), dataset.work("output")
    match.shortlist_opportunities(spark, *paths)
    ingest_profiles(dataset.topic(), store, dataset.work("progress")).awaitTermination()
    return match.refresh_shortlists(spark, *paths)


def match_as_of_posting(spark: SparkSession, folder: str) -> DataFrame:
    """Return each opportunity's point-in-time shortlist, as of when it was posted."""
    dataset = Dataset(spark, folder)
    return history.shortlists_as_of_posting(
        dataset.opportunities(), dataset.students(), dataset.topic().read()
    )


def stable_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Assign students to opportunities one-to-one, highest scores first."""
    dataset = Dataset(spark, folder)
    return placement.stable_placement(dataset.matcher(), dataset.opportunities())


def nearest_candidates_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to 500 nearest students per opportunity by MinHash search, before any filtering."""
    dataset = Dataset(spark, folder)
    return approximate.nearest_candidates(dataset.opportunities(), dataset.students())


def similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find opportunity-student pairs with a similarity of at least 0.7. A few may be missed."""
    dataset = Dataset(spark, folder)
    return approximate.approx_similar_pairs(dataset.opportunities(), dataset.students())
