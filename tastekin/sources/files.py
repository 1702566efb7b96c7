"""Small-file I/O on whichever file system Spark is configured for. Not used for row data."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create or overwrite the file, so it is never partial, even after a crash."""
        overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
        fs = self._system
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(self._draft(text), self._path, overwrite)

    def publish_text(self, text: str) -> None:
        """Atomically create the file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._draft(text)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self._make_new_folder()
        try:
            yield
        finally:
            self.remove_own_folder()

    def remove_own_folder(self) -> None:
        """Recursively delete the directory, which the caller must have created in this run."""
        self._system.delete(self._path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)

    def _draft(self, text: str):
        """Write the text to a hidden temporary file in the same directory and return its path."""
        temp_path = self._hadoop.Path(self._path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path
