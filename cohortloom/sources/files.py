"""I/O for small metadata files on any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._resolve(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._resolve(name)) if self.exists(name) else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write text to a new file, raising an error if the file already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the target already exists. Return True on success."""
        if self.exists(new_name):
            return False
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        return self._fs.rename(self._resolve(name), target)

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
