"""Small-file I/O and directory listing on the Spark session's configured file system."""

from __future__ import annotations

import re
import string
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Hadoop and Spark treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in tasks. The schemes match except for S3."""
    # Java leaves non-ASCII characters in URIs unescaped, and Arrow rejects them.
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )


class HadoopStorage:
    """Wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for clients unaware of the cluster's default file system."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toUri().toString()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        file_system, hadoop_path = self._locate(f"{literal_path(folder)}/{pattern}")
        return sorted(
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or ()
        )

    def read(self, path: str) -> bytes:
        file_system, hadoop_path = self._locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a file, failing if it already exists unless ``overwrite`` is set."""
        file_system, hadoop_path = self._locate(path)
        stream = file_system.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, folder: str) -> None:
        """Recursively delete a directory. Only use on randomly named directories the caller created in this run."""
        file_system, hadoop_path = self._locate(folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    def make_scratch_folder(self, parent: str) -> str:
        """Create an empty scratch directory in ``parent``. Only the new directory is deleted on application exit."""
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        file_system, hadoop_path = self._locate(folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        return folder

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
