"""Student store backends, holding one complete profile per student ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitrank.operators.columns import repartition_scan
from fitrank.schemas import STORED_FIELDS, STUDENT_SCHEMA, to_ddl
from fitrank.sources.folders import read_parquet
from fitrank.sources.tables import KeyedTable

STORE_SCHEMA = {**STUDENT_SCHEMA, "last_offset": "bigint"}


class ParquetStore(KeyedTable):
    """Parquet-backed store that keeps the profile with the highest message offset per student.

    This makes upserts idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORE_SCHEMA, ["student_id"], "last_offset")

    def load(self, students_df: DataFrame) -> None:
        """Overwrite the store with a student snapshot. Any message supersedes a loaded profile."""
        self.replace(students_df.withColumn("last_offset", lit(None)))

    def students(self, with_offsets: bool = False) -> DataFrame:
        """Return the current profiles. A plain Parquet table of students is also supported."""
        active_commits = self.commits()
        schema = STORE_SCHEMA if with_offsets else STUDENT_SCHEMA
        if not active_commits:
            return read_parquet(self.spark, self.folder.path, schema)
        current_df = self.read().select(*schema)
        return repartition_scan(current_df) if len(active_commits) == 1 else current_df

    def create(self) -> None:
        self.folder.create()


class MongoStore:
    """MongoDB-backed profile store, keyed by `_id`. Requires the MongoDB Spark connector.

    Upserts are last-write-wins, which is correct as long as a student's messages arrive in order.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, uri

    def has(self, tag: str) -> bool:
        """Return False, as tags are not stored. Replaying a batch rewrites identical documents."""
        return False

    def revision(self) -> None:
        """Return None, as a collection exposes no revision for change detection."""

    def upsert(self, df: DataFrame, tag: str | None = None) -> bool:
        documents_df = df.select(col("student_id").alias("_id"), *STORED_FIELDS)
        documents_df.write.format("mongodb").mode("append").options(
            **{
                "connection.uri": self.uri,
                "operationType": "replace",
                "upsertDocument": "true",
            }
        ).save()
        return True

    def students(self, with_offsets: bool = False) -> DataFrame:
        reader = self.spark.read.format("mongodb").schema(
            to_ddl({"_id": "bigint", **STORED_FIELDS})
        )
        documents_df = reader.option("connection.uri", self.uri).load()
        students_df = documents_df.withColumnRenamed("_id", "student_id").filter(
            "student_id IS NOT NULL"
        )
        return (
            students_df.selectExpr("*", "bigint(NULL) AS last_offset")
            if with_offsets
            else students_df
        )

    def create(self) -> None:
        """No-op: MongoDB creates the collection on the first write."""


Store = ParquetStore | MongoStore


def open_store(spark: SparkSession, location: str) -> Store:
    """Open a Parquet store at a path, or a MongoDB store at `mongodb://host/database.collection`."""
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return MongoStore(spark, location)
    return ParquetStore(spark, location)
