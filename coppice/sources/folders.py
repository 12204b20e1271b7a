"""Helpers for Hadoop file system paths and for shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from coppice.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require(self) -> "Location":
        if not self.exists():
            raise InputError(f"input {self._path.toString()} does not exist")
        return self

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def full_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._file_system.makeQualified(self._path).toString()

    def size(self) -> int:
        return self._file_system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the names of the directory's children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def create_file(self, text: str = "") -> None:
        """Create a small text file at this path, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="coppice-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return f"{get_shared_folder(spark)}/coppice/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a work directory, yield its path and delete it on exit."""
    temp_dir = Location(spark, work_folder(spark, purpose))
    temp_dir._file_system.mkdirs(temp_dir._path)
    try:
        yield temp_dir.full_path()
    finally:
        temp_dir._file_system.delete(temp_dir._path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a work directory, for jobs that read it repeatedly.

    A checkpoint is read back one full row at a time; Parquet allows batching and column pruning.
    """
    spark = df.sparkSession
    path = work_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
