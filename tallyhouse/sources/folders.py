"""Small-file and listing operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API.

    Renames are atomic on HDFS and POSIX file systems. On object stores that rename by copying, files still appear
    atomically, but folder moves are not atomic and concurrent writes to the same path go undetected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def pattern(self, names: Sequence[str]) -> str:
        """Return one glob pattern matching all the given subfolders, since a catalog table has only one location."""
        return self.path(names[0] if len(names) == 1 else "{" + ",".join(names) + "}")

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def children(self, name: str) -> list[str]:
        """List the names directly inside the subfolder `name`, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(name))
        )

    def make(self, name: str) -> str:
        """Create the subfolder if it does not exist and return its path."""
        self._fs.mkdirs(self._hadoop_path(name))
        return self.path(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder without overwriting an existing destination."""
        if self.has(new_name) or not self._fs.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically without overwriting an existing one."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


class TemporaryFolder(Folder):
    """A new folder with a unique name under `parent`, removed on `close` or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tallyhouse-{uuid.uuid4().hex}")
        self._own_path = self._new_path(self.location)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def close(self) -> None:
        self._fs.cancelDeleteOnExit(self._own_path)
        self._fs.delete(self._own_path, True)
