"""File utilities for any file system accessible to the Spark session."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI in the format accepted by ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._system.makeQualified(location).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._child("")).isDirectory()

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on paths created by the current job."""
        self._system.delete(self._child(name), True)

    def version(self) -> tuple[int, int]:
        """Return the modification time and length of the path itself."""
        status = self._system.getFileStatus(self._child(""))
        return status.getModificationTime(), status.getLen()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._child("")) if self.has("") else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._child(name)
        self._system.mkdirs(target.getParent())
        if self.has(name) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stage-{uuid4().hex}")
        self.make()
        self._system.deleteOnExit(self._child(""))

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._child(""))
        self.remove("")


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path, for code without a Spark session, such as executor tasks."""
    path = path.removeprefix("file:")
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def write_atomically(path: str, content: bytes | memoryview) -> None:
    """Write to a temporary file and rename it, so a retried or failed task cannot corrupt the output."""
    filesystem, target = resolve_path(path)
    parent_dir = target.rpartition("/")[0]
    temp_path = f"{parent_dir}-draft-{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, target)
