"""Helpers for paths, markers and metadata files on any file system configured in Spark (local, HDFS, S3, ...).

Row data never passes through this module; Spark reads and writes it directly.
"""

import posixpath
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the percent-encoded URI of ``name``."""
        return self._locate(name).toUri().toString()

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``."""
        return Folder(self.spark, self.path_of(name))

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists, defaulting to this directory."""
        return self._fs.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._fs.isFile(self._locate(name))

    def can_open(self, name: str) -> bool:
        """Return whether Spark can read ``name``.

        Hadoop rejects colons in local file names and in paths that also contain glob metacharacters.
        """
        if ":" not in name:
            return True
        try:
            if self.has_file(name):
                self._fs.open(self._locate(name)).close()
        except IllegalArgumentException:
            return False
        return self.path_of(name) == escape_glob(self.path_of(name))

    def entries(self) -> list[DirectoryEntry]:
        """List the directory's immediate children, sorted by name."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._locate(""))
        children = [
            DirectoryEntry(s.getPath().getName(), s.isDirectory(), s.getLen())
            for s in statuses
        ]
        return sorted(children, key=lambda entry: entry.name)

    def size_of(self, name: str) -> int:
        """Return the total size of ``name`` in bytes, including any nested files."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def touch(self, name: str) -> None:
        """Create the empty file ``name``."""
        self._fs.create(self._locate(name), True).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        self._fs.mkdirs(self._locate(new_name).getParent())
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self.path_of(name)} to {new_name}")

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, name)

    def read_note(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_numbered_note(self) -> int:
        """Return the highest N in the file sequence ``1.json`` to ``N.json``, or 0 if there are none.

        Uses exponential search to avoid listing the directory.
        """
        latest_number, step = 0, 1
        while step:
            if self.exists(f"{latest_number + step}.json"):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return latest_number

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))


class TemporaryFolder(Folder):
    """A temporary directory with a unique generated name, and therefore the only kind the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._locate(""), True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._locate(""))
        self._fs.deleteOnExit(self._locate(""))

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
