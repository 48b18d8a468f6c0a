"""File operations and scratch space on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from waveloom.errors import RequestError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    return uri.replace("s3a://", "s3://", 1)


class Storage:
    """Basic file operations using the Hadoop FileSystem API, supporting any location Spark can read or write."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return ``path`` as an absolute, percent-encoded URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def for_arrow(self, path: str) -> tuple[FileSystem, str]:
        """Resolve ``path`` to a PyArrow file system and path, usable on the driver and in tasks."""
        return FileSystem.from_uri(to_arrow_uri(self.uri(path)))

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, folder: str) -> list[str]:
        """The sorted names in ``folder``; none if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def concatenate(self, parts: list[str], target: str) -> None:
        """Concatenate ``parts`` into the file ``target`` using a buffered copy."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        fs, hadoop_path = self._resolve(target)
        output = fs.create(hadoop_path, True)
        try:
            for part in parts:
                part_fs, part_path = self._resolve(part)
                stream = part_fs.open(part_path)
                try:
                    copy_bytes(stream, output, 1 << 20)
                finally:
                    stream.close()
        finally:
            output.close()

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)
        return folder

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        fs, hadoop_path = self._resolve(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def work_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` that is deleted if the block succeeds and kept on failure."""
        folder = self._new_folder(parent, prefix)
        yield folder
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is accessible to all executors and deleted when the application exits.

    The folder is created under ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RequestError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return Storage(spark).session_folder(base_dir, f"waveloom-{label}")


def read_parquet_like(template_df: DataFrame, path: str) -> DataFrame:
    """Read Parquet using the schema of ``template_df``, skipping schema inference."""
    return template_df.sparkSession.read.schema(template_df.schema).parquet(path)


def write_scratch(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> str:
    """Write ``df`` as Parquet to shared scratch space with the given writer ``options`` and return the new path."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.options(**(options or {})).parquet(path)
    return path


def stage(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` in shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss and allows column pruning in later reads.
    """
    return read_parquet_like(df, write_scratch(df, label, options))
