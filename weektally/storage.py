"""Helpers for listings, markers and other small files on any file system that Spark writes to."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_read_by(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is in this folder."""
        files = df.inputFiles() if self.exists() else []
        # Compare only the path component, because different URIs can refer to one file system.
        folder_path = f"{self._new_path(self.uri).toUri().getPath()}/"
        return any(
            f"{unquote(urlsplit(file).path)}/".startswith(folder_path) for file in files
        )

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted file and subfolder names that start with ``prefix``."""
        entries = self._fs.listStatus(self._root) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def new_scratch(self) -> str:
        """Create a uniquely named temporary subfolder that Hadoop deletes on application exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def brief_scratch(self) -> Iterator[str]:
        """Like ``new_scratch``, but delete the subfolder when the context exits."""
        scratch_path = self.new_scratch()
        try:
            yield scratch_path
        finally:
            self._fs.delete(self._new_path(scratch_path), True)
            self._fs.cancelDeleteOnExit(self._new_path(scratch_path))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.uri}.")

    def write_text(self, name: str, text: str) -> None:
        self._write(name, text.encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self._write(temp_name, content)
        self.rename(temp_name, name)

    def join_files(
        self, name: str, header: str, source: "Folder", parts: Iterable[str]
    ) -> None:
        """Concatenate ``header`` and the files ``parts`` from ``source`` into a single file."""
        with closing(self._fs.create(self._child(name), True)) as output:
            output.write(header.encode())
            for part in parts:
                with closing(source._fs.open(source._child(part))) as stream:
                    self._jvm.org.apache.commons.io.IOUtils.copyLarge(stream, output)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def _write(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._child(name), True)) as stream:
            stream.write(content)
