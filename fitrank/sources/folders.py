"""Directory and Parquet I/O helpers for any file system that Spark supports."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fitrank.operators.columns import repartition_scan
from fitrank.schemas import ROW_ID_COLUMNS, Columns, to_ddl

# Spark readers ignore names that start with an underscore or a dot.
VISIBLE_FILES_GLOB = "[!_.]*"


class File(NamedTuple):
    """File metadata. `below` is `path` with the listed folder's prefix removed."""

    path: str
    below: str
    size: int
    modified_ms: int


class Folder:
    """A directory whose entries are added atomically by writing to a staging path and renaming."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(self._settings)
        self._own_last: str | None = None

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def create(self) -> None:
        if not self._files.exists(self._root):
            self._files.mkdirs(self._root)

    def names(self, pattern: str = VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted entry names matching `pattern`; by default, all visible to Spark."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last(self, pattern: str = VISIBLE_FILES_GLOB) -> str | None:
        """Return the last matching name in sort order without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._entry(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def files(self) -> Iterator[File]:
        """Yield all files recursively, including hidden files."""
        root = self._files.makeQualified(self._root).toString()
        listing = self._files.listFiles(self._root, True)
        while listing.hasNext():
            status = listing.next()
            path = status.getPath().toString()
            yield File(
                path,
                path.removeprefix(root),
                status.getLen(),
                status.getModificationTime(),
            )

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def set_time(self, name: str, modified_ms: int) -> None:
        self._files.setTimes(self._entry(name), modified_ms, -1)

    def copy_in(self, source: str, name: str) -> None:
        source_path = self._hadoop_path(source)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source_path.getFileSystem(self._settings),
            source_path,
            self._files,
            self._entry(name),
            False,
            self._settings,
        )

    def add(self, name: str, write: Callable[[str], bool]) -> bool:
        """Run `write` on a hidden staging path and commit it as `name` if `write` returns True."""
        staging_name = f"_pending-{uuid.uuid4().hex}"
        if not write(f"{self.path}/{staging_name}"):
            self._files.delete(self._entry(staging_name), True)
            return False
        self._rename(staging_name, name)
        return True

    def supersede(self, name: str, write: Callable[[str], bool]) -> None:
        """Call `add`, then delete the entry from this instance's previous `supersede` call."""
        self.add(name, write)
        if self._own_last is not None:
            self._files.delete(self._entry(self._own_last), True)
        self._own_last = name

    def add_together(self, writers: Mapping[str, Callable[[str], None]]) -> None:
        """Commit multiple entries so that all come from the same run, even after an interruption.

        Entries are written to a hidden staging directory and then moved into place. A rerun either
        starts over or finishes the pending moves; it fails only if an earlier run completed.
        """

        def write_all(path: str) -> bool:
            for name, writer in writers.items():
                writer(f"{path}/{name}")
            return True

        staging_dir = next(
            (name for name in self.names("_ready-*") if self.names(f"{name}/*")), None
        )
        if staging_dir is None:
            if existing_names := [name for name in writers if self.names(name)]:
                raise FileExistsError(
                    f"{self.path} already holds {' and '.join(existing_names)}"
                )
            staging_dir = f"_ready-{uuid.uuid4().hex}"
            self.add(staging_dir, write_all)
        for name in self.names(f"{staging_dir}/*"):
            self._rename(f"{staging_dir}/{name}", name)

    def add_text(self, name: str, text: str) -> None:
        def write(path: str) -> bool:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            return True

        self.add(name, write)

    def text(self, name: str) -> str | None:
        """Return the content of a small text file, or None if it does not exist."""
        if not self._files.exists(self._entry(name)):
            return None
        stream = self._files.open(self._entry(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def _rename(self, source: str, name: str) -> None:
        target = self._entry(name)
        if self._files.exists(target) or not self._files.rename(
            self._entry(source), target
        ):
            raise FileExistsError(f"Another writer has added {self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def read_parquet(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a Parquet file, or recursively read all Parquet files in a directory."""
    reader = spark.read.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return repartition_scan(
        reader.parquet(path), *[name for name in ROW_ID_COLUMNS if name in schema]
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Columns,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest first. By default, a batch reads all new files."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so express a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing path is never overwritten."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
