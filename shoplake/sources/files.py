"""Directory listings and marker files on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# The marker file Spark creates after a successful write, and the writer option that enables it.
SUCCESS_MARKER = "_SUCCESS"
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Safe as a delimiter between paths because Hadoop collapses repeated slashes.
_SEPARATOR = "////"


class Folder:
    """A location that Spark can read and write, such as a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def require(self) -> None:
        """Raise if the path does not exist, so a mistyped source is not treated as empty."""
        if not self.exists():
            raise FileNotFoundError(self.path)

    def create(self) -> "Folder":
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> set[str]:
        """Return the paths matching ``pattern``, relative to this folder."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        fs, path = Folder(self.spark, f"{escaped_path}/{pattern}").hadoop()
        statuses = fs.globStatus(path)
        if not statuses:
            return set()
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        depth = pattern.count("/") + 1
        return {
            "/".join(full_path.split("/")[-depth:])
            for full_path in joined.split(_SEPARATOR)
        }

    def move_to(self, target: "Folder") -> None:
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        fs, path = (self / name).hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid4().hex}"
        fs, path = temp_file.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
