"""Folder operations on any file system configured in Spark. Never deletes or overwrites data."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# JVM exceptions that signal a thread interrupt, including during file I/O.
_INTERRUPT_EXCEPTIONS = {
    "java.lang.InterruptedException",
    "java.io.InterruptedIOException",
    "java.nio.channels.ClosedByInterruptException",
}


def is_storage_failure(error: Exception) -> bool:
    """Return whether an error came from the file system rather than an interrupt or a bad plan."""
    is_io_error = isinstance(error, OSError)
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        cause_class = cause.getClass()
        if cause_class.getName() in _INTERRUPT_EXCEPTIONS:
            return False
        while cause_class is not None and not is_io_error:
            is_io_error = cause_class.getName() == "java.io.IOException"
            cause_class = cause_class.getSuperclass()
        cause = cause.getCause()
    return is_io_error


class Folder:
    """A folder at any path Spark supports, such as a local path, ``hdfs://`` or ``s3a://``.

    Methods take paths relative to the folder, and ``"."`` is the folder itself.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def exists(self, name: str = ".") -> bool:
        """Return whether a file or folder exists."""
        return self._files.exists(self._resolve(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme Spark resolves."""
        return self._files.makeQualified(self._resolve(".")).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._files.isFile(self._resolve("."))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        statuses = (
            self._files.listStatus(self._resolve(name)) if self.exists(name) else []
        )
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string to avoid three JVM calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        entry_names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
        return sorted(
            entry for entry in entry_names if not entry.startswith(("_", "."))
        )

    def size(self, name: str = ".") -> int:
        """Return the total size of a folder in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        parent, slash, file_name = name.rpartition("/")
        temp_path = f"{parent}{slash}_{file_name}.{uuid.uuid4().hex[:8]}"
        stream = self._files.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.publish(temp_path, name):
            raise FileExistsError(f"{self.path}/{name}")

    def publish(self, temp_path: str, name: str) -> bool:
        """Rename a hidden temporary file or folder to ``name``. Return False if ``name`` exists."""
        target = self._resolve(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            return False
        self._move(temp_path, name)
        # If a concurrent writer created the target folder first, the rename moved ours inside it.
        nested_path = f"{name}/{temp_path.rpartition('/')[2]}"
        if has_conflict := self.exists(nested_path):
            self._move(nested_path, temp_path)
        return not has_conflict

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    @cached_property
    def _files(self) -> JavaObject:
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._resolve(".").getFileSystem(hadoop_conf)

    @cached_property
    def _path_class(self) -> JavaClass:
        return self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
