"""File system operations that Spark's DataFrame API lacks, for any Hadoop-compatible store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader limited to about `batch_bytes` of whole files per micro-batch, or unlimited if unset."""
    return spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )


class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, _HADOOP_PATH)(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a mounted disk rather than a distributed store."""
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def require(self) -> "Folder":
        """Raise `FileNotFoundError` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"Input not found: {self.path}")
        return self

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a small file at this path, overwriting any existing file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique, hidden staging path in this directory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def move_unless_taken(self, target: "Folder") -> None:
        """Move this directory to `target` with a single rename, or do nothing if `target` exists."""
        if not target.exists() and not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Intended only for directories that the caller has just created."""
        self._files.delete(self._path, True)
