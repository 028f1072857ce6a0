"""Reports on the matching rules, the student pool and duplicate records."""

from pyspark.sql import DataFrame, SparkSession

from fitrank.plans import approximate, diagnostics, duplicates, learning, pool
from fitrank.plans.requests import union_request_channels
from fitrank.queries.dataset import Dataset


def match_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count students left after each filter per opportunity, to explain short or empty lists."""
    dataset = Dataset(spark, folder)
    return diagnostics.eligibility_funnel(dataset.matcher(), dataset.opportunities())


def student_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each student is eligible and shortlisted, to find under- or overexposure."""
    dataset = Dataset(spark, folder)
    return diagnostics.exposure(dataset.matcher(), dataset.opportunities())


def missing_token_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three skills or courses that would each add the most opportunities per student."""
    dataset = Dataset(spark, folder)
    return diagnostics.token_gains(dataset.matcher(), dataset.opportunities())


def blocking_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three tokens per opportunity that individually exclude the most students."""
    dataset = Dataset(spark, folder)
    return diagnostics.blocking_tokens(dataset.matcher(), dataset.opportunities())


def similarity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched pairs, opportunities and students at each similarity threshold."""
    dataset = Dataset(spark, folder)
    return diagnostics.threshold_sweep(dataset.matcher(), dataset.opportunities())


def score_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how sensitive shortlists are to the weighting of similarity against match ratio."""
    dataset = Dataset(spark, folder)
    return diagnostics.weight_sweep(dataset.matcher(), dataset.opportunities())


def request_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, unmatched and rejected requests by day and channel."""
    dataset = Dataset(spark, folder)
    requests = union_request_channels(dataset.requests(), dataset.uploads())
    return diagnostics.daily_outcomes(dataset.matcher(), requests)


def hash_table_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Report observed and expected recall of similar pairs for 1, 3, 5 and 10 MinHash tables."""
    dataset = Dataset(spark, folder)
    return approximate.table_recall(dataset.opportunities(), dataset.students())


def token_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List every token in the store with its frequency, spellings and hash collisions."""
    return pool.vocabulary(Dataset(spark, folder).students())


def misspelled_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely typos that prevent a student's token from matching, with their corrections."""
    return pool.find_misspellings(Dataset(spark, folder).students())


def token_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count the students that have each token and the opportunities that require it."""
    dataset = Dataset(spark, folder)
    return pool.supply_and_demand(dataset.students(), dataset.opportunities())


def major_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize students by major: count, missing values, mean GPA and hours, and top skills."""
    return pool.major_summary(Dataset(spark, folder).students())


def minimum_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate GPA and hours percentiles per major, to pick minimums that enough students meet."""
    return pool.gpa_and_hours_percentiles(Dataset(spark, folder).students())


def frequent_skill_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent sets of two to four skills that an opportunity can realistically require."""
    return pool.frequent_skill_sets(Dataset(spark, folder).students())


def similar_students(spark: SparkSession, folder: str) -> DataFrame:
    """Find each student's ten nearest neighbors, as substitutes for a shortlisted candidate."""
    return duplicates.similar_students(Dataset(spark, folder).students())


def near_duplicate_profiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of students with nearly identical CVs, such as duplicate registrations."""
    return duplicates.near_duplicates(Dataset(spark, folder).students())


def duplicate_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the profiles that belong to the same person and identify the canonical one."""
    return duplicates.group_duplicate_profiles(Dataset(spark, folder).students())


def opportunity_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group reposts and incrementally edited versions of an opportunity."""
    return duplicates.opportunity_families(Dataset(spark, folder).opportunities())


def predict_major(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each student's major with a model trained on other students' skills and courses."""
    return learning.predict_majors(Dataset(spark, folder).students())


def profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into at most twenty talent pools by token similarity."""
    return learning.cluster_students(Dataset(spark, folder).students())


def suggest_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest five likely skills per student, holding out some skills to measure the hit rate."""
    return learning.suggest_skills(Dataset(spark, folder).students(), hide=True)
