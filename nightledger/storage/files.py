"""Folder and small-file operations on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if the folder does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/{unique_name('_draft')}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise (FileExistsError if self.exists(new_name) else OSError)(
                f"{self.path}/{new_name}"
            )


class TemporaryFolder(Folder):
    """A uniquely named folder created under ``parent``. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{unique_name(prefix)}")
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._at(""))
