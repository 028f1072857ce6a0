"""Access to the tables in a data folder, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fitrank import schemas
from fitrank.plans.matching import Matcher
from fitrank.sources.export import EXPORT_SCHEMA, Watermark, WatermarkStore
from fitrank.sources.folders import read_parquet
from fitrank.sources.store import ParquetStore
from fitrank.sources.topic import FolderTopic
from fitrank.workspace import scratch_folder


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._work: str | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def work(self, name: str) -> str:
        """Return an output path in the query's scratch folder."""
        self._work = self._work or scratch_folder(self.spark, "query")
        return f"{self._work}/{name}"

    def export(self) -> DataFrame:
        return self._read("cv_export", EXPORT_SCHEMA)

    def mark(self) -> Watermark:
        return WatermarkStore(self.spark, self.path("publish_progress")).read()

    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("profile_messages"))

    def students(self) -> DataFrame:
        return self._read("students", schemas.STUDENT_SCHEMA)

    def opportunities(self) -> DataFrame:
        return self._read("opportunities", schemas.OPPORTUNITY_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read("json_requests", schemas.JSON_REQUEST_SCHEMA)

    def uploads(self) -> DataFrame:
        return self._read("uploads", schemas.UPLOAD_SCHEMA)

    def matcher(self) -> Matcher:
        return Matcher(self.students())

    def store(self) -> ParquetStore:
        """Return a store over the students table, for read-only use."""
        return ParquetStore(self.spark, self.path("students"))

    def writable_store(self) -> ParquetStore:
        """Create a writable store seeded from the students table."""
        store = ParquetStore(self.spark, self.work("store"))
        store.load(self.students())
        return store

    def _read(self, table: str, schema: schemas.Columns) -> DataFrame:
        return read_parquet(self.spark, self.path(table), schema)
