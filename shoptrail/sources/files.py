"""Small-file I/O on any file system that Spark can access, such as HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def create_until_exit(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self._system.exists(self._at()):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._at())
        self._system.deleteOnExit(self._at())

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._at(name))

    def names(self, subfolder: str, prefix: str = "") -> list[str]:
        """Return the sorted names in `subfolder` that start with `prefix`, or [] if it is missing."""
        if not self.holds(subfolder):
            return []
        entries = self._system.listStatus(self._at(subfolder))
        entry_names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._at(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a file or subfolder to `new_name`."""
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def remove(self, name: str = "") -> None:
        """Delete an entry or the folder itself. Use only on paths the caller created in this run."""
        self._system.cancelDeleteOnExit(self._at(name))
        self._system.delete(self._at(name), True)
