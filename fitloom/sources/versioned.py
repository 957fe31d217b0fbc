"""Versioned Parquet tables, updated by writing a new version instead of overwriting in place."""

from __future__ import annotations

import io
import itertools
import json
import re
import uuid
from collections import deque
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from fitloom.functions.vectors import quoted
from fitloom.sources.small_tables import create_arrow_table, parsed_schema
from fitloom.sources.storage import HadoopStorage, literal_path

KEEP_SNAPSHOTS_CONF = "spark.fitloom.keepSnapshots"
CURRENT_POINTER_FILE = "_CURRENT"

_SUCCESS_MARKER_PATTERN = re.compile(r".*/(?P<folder>v(?P<version>\d+)-\w+)/_SUCCESS")
_SINGLE_PART_FILE = "part-00000.parquet"


class VersionedTable:
    """A table of numbered versions, each stored in a plain Parquet directory ``v<number>-<attempt>``.

    A version is committed once its ``_SUCCESS`` marker exists, so readers never see partial writes. Each attempt
    uses its own directory, so a job or micro-batch retried after a crash simply writes its version again.
    Versions represent either log entries (see :meth:`read_log`) or snapshots (see :class:`SnapshotTable`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._storage = HadoopStorage(spark)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._folders())

    def unbroken_until(self) -> int:
        """Return the lowest uncommitted version number, which is where an interrupted log resumes."""
        committed = self._folders()
        return next(
            version for version in itertools.count() if version not in committed
        )

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write ``df`` as the given version (by default the next one) and return its directory name."""
        folder = self._begin(
            max(self.versions(), default=-1) + 1 if version is None else version,
            df.schema,
        )
        # Coalesce driver-local data to avoid writing one tiny file per core.
        output_df = df.coalesce(1) if df.isLocal() else df
        writer = output_df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        self._completed(folder)
        return folder

    def write_rows(self, rows: Iterable[Sequence], schema: str, version: int) -> None:
        """Write rows from the driver without a Spark job, so model state is cheap to save after every step."""
        folder = self._begin(version, parsed_schema(schema))
        buffer = io.BytesIO()
        pq.write_table(create_arrow_table(rows, schema), buffer)
        self._storage.create(
            f"{self.path}/{folder}/{_SINGLE_PART_FILE}", buffer.getvalue()
        )
        self._storage.create(f"{self.path}/{folder}/_SUCCESS", b"")
        self._completed(folder)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, by default the latest."""
        return self.read_folders([self._folder(version)])

    def read_rows(self, version: int | None = None) -> list[Row]:
        """Read the rows written by :meth:`write_rows` in their original order, without a Spark job."""
        content = self._storage.read(
            f"{self.path}/{self._folder(version)}/{_SINGLE_PART_FILE}"
        )
        return [
            Row(**row) for row in pq.ParquetFile(io.BytesIO(content)).read().to_pylist()
        ]

    def read_log(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read all committed versions from ``start`` (inclusive) to ``stop`` (exclusive)."""
        folders = self._folders()
        return self.read_folders(
            [folders[v] for v in folders if start <= v and (stop is None or v < stop)]
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"{self.path} has no such complete version")
        paths = (literal_path(f"{self.path}/{folder}") for folder in folders)
        schema = self.schema_in(folders[-1])
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )

    def schema_in(self, folder: str) -> StructType:
        return StructType.fromJson(
            json.loads(self._storage.read(f"{self.path}/{folder}/_schema.json"))
        )

    def _begin(self, version: int, schema: StructType) -> str:
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        # Store the schema separately: Parquet loses partition column types, and the whole schema if there are no rows.
        self._storage.create(
            f"{self.path}/{folder}/_schema.json", schema.json().encode()
        )
        return folder

    def _completed(self, folder: str) -> None:
        """Hook called after a version is committed. No-op for logs."""

    def _folder(self, version: int | None) -> str:
        folders = self._folders("*" if version is None else f"{version:08d}")
        if not folders:
            raise FileNotFoundError(f"{self.path} has no such complete version")
        return folders[max(folders)]

    def _folders(self, version_glob: str = "*") -> dict[int, str]:
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            self._storage.find(self.path, f"v{version_glob}-*/_SUCCESS"),
        )
        return {
            int(marker["version"]): marker["folder"] for marker in markers if marker
        }


class SnapshotTable(VersionedTable):
    """A table where each version supersedes the previous one. ``_CURRENT`` points other tools to the latest directory.

    Only the latest ``spark.fitloom.keepSnapshots`` (default 10) versions written by this instance are retained. This
    bounds storage for a running stream and never deletes versions from earlier runs or other writers.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.n_kept = int(spark.conf.get(KEEP_SNAPSHOTS_CONF, "10"))
        if self.n_kept < 2:
            raise ValueError(
                f"{KEEP_SNAPSHOTS_CONF} must be at least 2, since a repeated batch builds on the one before"
            )
        self._written: deque[str] = deque()

    def _completed(self, folder: str) -> None:
        self._storage.create(
            f"{self.path}/{CURRENT_POINTER_FILE}", folder.encode(), overwrite=True
        )
        self._written.append(folder)
        while len(self._written) > self.n_kept:
            self._storage.remove(f"{self.path}/{self._written.popleft()}")
