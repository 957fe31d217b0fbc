"""Readers for headerless text files with one point per line, given as any number of comma-separated decimals.

Lines are read and parsed in the JVM. Spark's reader strips a byte order mark (BOM) from the first line, which would
let that line parse when any other line with a BOM would not, so tasks also check the first three bytes of every file.
"""

from __future__ import annotations

import codecs
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    url_decode,
    when,
)

from fitloom.errors import InvalidInputError
from fitloom.functions.constants import prevent_inlining
from fitloom.functions.parsing import split_numbers
from fitloom.functions.vectors import all_finite
from fitloom.operators.key_ranges import KeyRanges
from fitloom.operators.ordering import head_row
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.sources.storage import arrow_location, literal_path
from fitloom.workspace import cached, materialize, get_shuffle_partitions

# The file ID comes from the partition directory (``file_id=17/``), which may contain several part files, or else from
# the last number in the file name (``points-17.csv``).
_FOLDER_FILE_ID_PATTERN = r"/file_id=(-?\d+)/[^/]*$"
_FILENAME_ID_PATTERN = r"^[^.]*?(\d+)[^.\d]*(\.|$)"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MIN_FILES_PER_TASK = 32


def read_points_csv(
    spark: SparkSession,
    path: str | list[str],
    strict: bool = False,
    keep_text: bool = False,
) -> DataFrame:
    """Read one or more point files, or all files under a directory, into one row per line.

    The columns are ``row_idx``, a contiguous 0-based index over all lines; ``file_id`` and ``file_path``, the sort
    keys that order the files; ``line_no``, the 1-based line number within that path; and ``features``, which is null
    unless every field is a finite decimal number. Invalid lines raise an error if ``strict`` is set; otherwise they
    retain their ``line_text``. Set ``keep_text`` to retain it for all lines.

    Large files are read in parallel splits. Lines are numbered within each split and offset by the cumulative line
    count of the preceding splits, which avoids sorting the lines.
    """
    monotonic_id = monotonically_increasing_id()
    retained_text = when(isnull("features") | lit(keep_text), col("line_text"))
    # File splits can differ between actions, so materialize the lines to keep their IDs stable.
    lines = materialize(
        _read_parsed_lines(spark, path).withColumns(
            {"line_text": retained_text, "_serial": monotonic_id}
        )
    )
    split_offsets = _compute_split_offsets(lines)

    row_idx = col("_start") + (col("_serial") - col("_first"))
    has_bom = isnotnull("_marked_line") & (col("_serial") == col("_first"))
    indexed_df = lines.join(
        broadcast_if_small(split_offsets), ["file_path", "_split"]
    ).select(
        row_idx.alias("row_idx"),
        "file_id",
        "file_path",
        (row_idx - col("_file_start") + 1).alias("line_no"),
        when(has_bom, col("_marked_line"))
        .otherwise(col("line_text"))
        .alias("line_text"),
        when(~has_bom, col("features")).alias("features"),
    )
    if strict:
        raise_on_invalid_lines(indexed_df.filter(isnull("features")))
    return indexed_df


def stream_point_files(
    spark: SparkSession, folder: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the paths of new files under ``folder`` without reading their contents. See :func:`read_batch_lines`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder, recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
    )
    return files.select("path", "_metadata.file_path")


def read_batch_lines(files: DataFrame) -> DataFrame:
    """Read the lines of a :func:`stream_point_files` micro-batch as ``file_id, file_path, line_text, features``."""
    spark = files.sparkSession
    paths = {False: [], True: []}
    # Safe to collect because the stream limits the number of files per micro-batch.
    for path, has_bom in files.select(
        "path", _bom_line_column(col("file_path")).isNotNull()
    ).collect():
        paths[has_bom].append(literal_path(path))
    lines = _read_parsed_lines(spark, paths[False]).select(
        _extract_file_id().alias("file_id"), "file_path", "line_text", "features"
    )
    if paths[True]:
        lines = lines.union(
            read_points_csv(spark, paths[True], keep_text=True).select(*lines.columns)
        )
    return lines


def raise_on_invalid_lines(invalid_lines: DataFrame) -> None:
    """Raise ``InvalidInputError`` reporting the first invalid line, if any."""
    line = head_row(invalid_lines, "row_idx").first()
    if line is not None:
        raise InvalidInputError(
            f"line {line.line_no} of {line.file_path} is not a point: {line.line_text!r}"
        )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``_first`` monotonic ID, its row offset, its file's row offset and ``_marked_line``."""
    split_sizes = lines.groupBy("file_path", "_split").agg(
        F.min("_serial").alias("_first"), count("*").alias("_lines")
    )
    with cached(split_sizes.withColumn("file_id", _extract_file_id())) as splits:
        ranges = KeyRanges(splits, "file_id", "file_path", "_split", weight="_lines")
        # There are few rows but each opens a file, so set the task count explicitly instead of relying on data size.
        n_tasks = min(
            1 + ranges.n_rows // _MIN_FILES_PER_TASK,
            get_shuffle_partitions(lines.sparkSession),
        )
        file_columns = {
            "_file_start": F.min("_start").over(Window.partitionBy("file_path")),
            "_marked_line": _bom_line_column(
                when(col("_split") == 0, col("file_path"))
            ),
        }
        return materialize(
            ranges.numbered("_start")
            .repartition(n_tasks, "file_path")
            .withColumns(file_columns)
        )


def _read_parsed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS _split",
        "value AS line_text",
    )
    parsed_df = lines.withColumn(
        "features", prevent_inlining(split_numbers("line_text"))
    )
    return parsed_df.withColumn(
        "features", when(all_finite("features"), col("features"))
    )


def _bom_line_column(uri: Column) -> Column:
    """Return a column with the file's raw first line if it starts with a BOM, or null otherwise."""

    @arrow_udf("string")
    def read_bom_lines(uris: pa.Array) -> pa.Array:
        return pa.array(
            [uri and _read_bom_line(uri) for uri in uris.to_pylist()], pa.string()
        )

    return read_bom_lines(uri)


def _read_bom_line(uri: str) -> str | None:
    """Return the first line including its BOM, or ``None`` if there is no BOM or Arrow cannot open the file system."""
    try:
        file_system, path = arrow_location(uri)
    except (OSError, pa.ArrowException):
        return None
    with file_system.open_input_stream(path) as file:
        if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            return None
        return "\ufeff" + io.TextIOWrapper(
            file, "utf-8", errors="replace"
        ).readline().rstrip("\n")


def _extract_file_id() -> Column:
    """Extract the numeric file ID from ``file_path``, or null if there is none."""
    id_from_folder = regexp_extract("file_path", _FOLDER_FILE_ID_PATTERN, 1)
    id_from_name = regexp_extract(
        url_decode(substring_index("file_path", "/", -1)), _FILENAME_ID_PATTERN, 1
    )
    return coalesce(id_from_folder.try_cast("bigint"), id_from_name.try_cast("bigint"))
