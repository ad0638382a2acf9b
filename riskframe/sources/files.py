"""Small control file I/O and directory listing using Spark's file systems and credentials."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URL schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :attr:`Folder.url` to an Arrow file system and path, also usable on executors."""
    scheme, location = url.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._path_class = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._files = root.getFileSystem(self._context._jsc.hadoopConfiguration())
        self.url = self._files.makeQualified(root).toString().rstrip("/")

    def create(self, subfolder: str = "") -> None:
        self._files.mkdirs(self._path(subfolder))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the names of non-hidden entries directly under the folder or ``subfolder``."""
        entries = (
            self._files.listStatus(self._path(subfolder))
            if self.holds(subfolder)
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return [name for name in names if not name.startswith((".", "_"))]

    def contents(self, subfolder: str) -> list[str]:
        """Return the URLs of the entries that :meth:`names` lists for ``subfolder``."""
        return [f"{self.url}/{subfolder}/{name}" for name in self.names(subfolder)]

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file, using a paginated, non-recursive listing."""
        entries = self._files.listStatusIterator(self._path(""))
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getLen()

    def size(self, subfolder: str) -> int:
        """Return the total size in bytes of all files under ``subfolder``."""
        return self._files.getContentSummary(self._path(subfolder)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        if self.holds(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.url}/{name}")

    def replace_text(self, name: str, text: str) -> None:
        """Write a file atomically, replacing it if it already exists."""
        # Use Arrow: Hadoop would delete the old file first and orphan a local temp file's checksum.
        filesystem, root = resolve_arrow_filesystem(self.url)
        temp_path = f"{root}/{name}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        filesystem.move(temp_path, f"{root}/{name}")

    def discard(self, subfolder: str) -> None:
        """Recursively delete a temporary subfolder created by the caller."""
        self._files.delete(self._path(subfolder), True)

    def _path(self, name: str):
        return self._path_class(f"{self.url}/{name}")
