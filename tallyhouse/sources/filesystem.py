"""File system utilities for any Hadoop-compatible file system that Spark can access."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of the part files, commit markers, checksums and temporary directories created by a Spark write.
OUTPUT_FILE = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|_started_|_committed_)"
)


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = spark._jvm.org.apache.hadoop.fs.FileUtil
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self, hidden: str = "._") -> list[str]:
        """List sorted entry names, skipping any that start with a `hidden` character. A file returns its own name."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name[0] not in hidden)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        """Copy this file or directory to `target`, which must not already exist."""
        self._files.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            False,
            self._system.getConf(),
        )

    def rename(self, name: str) -> None:
        """Rename this file within its directory. The new name must not already exist."""
        target = self._new_path(self._path.getParent(), name)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"{self.qualified()} could not be renamed to {name}")

    def create(self, text: str = "") -> None:
        """Atomically create a small file by renaming a temporary one. The file must not already exist."""
        temp_path = self._new_path(
            self._path.getParent(), f".{self._path.getName()}.draft"
        )
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was created by another writer")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for `path`. Raise `FileExistsError` if it contains anything but Spark output."""
    unexpected = [
        name
        for name in Location(df.sparkSession, path).names(hidden="")
        if not OUTPUT_FILE.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"Not replacing {path}: {unexpected[0]} is not the output of a Spark job"
        )
    return df.write.mode("overwrite").option("path", path)
