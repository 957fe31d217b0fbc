"""Binary file format for a tokenized corpus, with document offsets compressed to a few bits each instead of 64.

File layout (little-endian):

1. the concatenated token ids of all documents, 16 bits each if the vocabulary fits, otherwise 32. They come first so
   that a training data loader can memory-map them directly;
2. the document offsets, from 0 to the token count, Elias-Fano encoded;
3. the document ids relative to the first one, Elias-Fano encoded;
4. a footer: the first document id, the byte offsets of sections 2 and 3, the bytes per token id, and a signature.

The ``manifest`` table lists the files in document order, each with its global token offset. It is published last and
references only files from successful tasks, so readers never see partial output from a lost executor or a rerun.
"""

from __future__ import annotations

import bisect
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fitloom.errors import InvalidInputError
from fitloom.functions.runs import (
    binary_column,
    slices_by_size,
    counts_to_offsets,
    raw_bytes,
)
from fitloom.jobs.outputs import publish_table, read_output
from fitloom.llm import elias_fano
from fitloom.llm.texts import select_texts_with_ids, map_texts
from fitloom.llm.tokenization import ENCODE_BATCH_BYTES, get_shared_tokenizer
from fitloom.operators.key_ranges import RANGE_COLUMN, KeyRanges
from fitloom.sources.storage import HadoopStorage, arrow_location
from fitloom.workspace import (
    materialize,
    get_shuffle_partitions,
    estimate_partitions_for_bytes,
)

_FOOTER_FORMAT = "<qQQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SIGNATURE = b"TOKEF01"
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCS_PER_READ = 1 << 14
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    output: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids under ``output`` in ascending ``doc_id`` order.

    Documents are range-partitioned by id, with roughly equal text per partition. Each task rolls over to a new file at
    the first document past ``tokens_per_file``; documents are never split. Null or empty text encodes to just
    ``end_id``. Rows with a null id are dropped, rows that share an id are all written consecutively, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = get_shared_tokenizer(spark, tokenizer_path)
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.n_ids - 1, end_id) < 1 << 16 else "<u4"
    )
    root = HadoopStorage(spark).uri(output)
    folder = f"files-{uuid.uuid4().hex[:12]}"

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, n_tokens = tokenizer.encoder().encode(batch["text"], end_id)
        return batch.drop_columns("text").append_column(
            "ids", binary_column(ids.astype(token_dtype), counts_to_offsets(n_tokens))
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for file_index, file_batches in groupby(
            _split_batches_by_file(batches, tokens_per_file * token_dtype.itemsize),
            itemgetter(0),
        ):
            name = f"{folder}/{task.partitionId():07d}-{file_index:09d}-{task.taskAttemptId()}.tokens"
            summary = _write_file(
                f"{root}/{name}", map(itemgetter(1), file_batches), token_dtype.itemsize
            )
            yield pa.RecordBatch.from_pylist([{"file": name, **summary}])

    ranges = KeyRanges(select_texts_with_ids(docs), "doc_id")
    # Tokenize before the shuffle because token ids are smaller than the text.
    encoded = map_texts(
        ranges.tagged(),
        encode_batch,
        f"doc_id bigint, {RANGE_COLUMN} int, ids binary",
        ENCODE_BATCH_BYTES,
    )
    sorted_docs = encoded.repartitionById(
        len(ranges), RANGE_COLUMN
    ).sortWithinPartitions("doc_id", "ids")
    files = materialize(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).hint("rebalance")
    )
    publish_table(
        KeyRanges(files, "file", weight="n_tokens").numbered("start"),
        output,
        "manifest",
    )


def read_token_files(spark: SparkSession, output: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit token ids.
    """
    root = HadoopStorage(spark).uri(output)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                file_system, path = arrow_location(f"{root}/{entry['file']}")
                with file_system.open_input_file(path) as source:
                    yield from TokenFile(source).batches(entry["start"])

    manifest = read_output(spark, output, "manifest")
    ((n_files, n_tokens),) = manifest.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(n_tokens), 0)"
    ).collect()
    n_partitions = min(
        n_files,
        max(
            get_shuffle_partitions(spark),
            estimate_partitions_for_bytes(spark, 4 * n_tokens),
        ),
    )
    files = manifest.select("file", "start").repartition(n_partitions)
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Only the encoded offsets and document ids are held in memory."""

    def __init__(self, source: pa.NativeFile):
        footer_start = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_start) if footer_start >= 0 else b""
        )
        if not footer.endswith(_SIGNATURE):
            raise InvalidInputError("this is not a complete token file")
        self._first_doc_id, offsets_start, doc_ids_start, bytes_per_token, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._source = source
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._bounds = elias_fano.EliasFano(
            source.read_at(doc_ids_start - offsets_start, offsets_start)
        )
        self._doc_ids = elias_fano.EliasFano(
            source.read_at(footer_start - doc_ids_start, doc_ids_start)
        )

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index ``place``."""
        return self._read(*self._bounds.between(place, place + 2).tolist())

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids for ``doc_id``, or None if it is not in this file."""
        relative_id = doc_id - self._first_doc_id
        index = bisect.bisect_left(self._doc_ids, relative_id)
        return (
            self[index]
            if index < len(self) and self._doc_ids[index] == relative_id
            else None
        )

    def batches(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-limited batches with the same schema as :func:`read_token_files`."""
        for start in range(0, len(self), _DOCS_PER_READ):
            stop = min(start + _DOCS_PER_READ, len(self))
            doc_ids = (
                self._doc_ids.between(start, stop).view(np.int64) + self._first_doc_id
            )
            chunk_offsets = self._bounds.between(start, stop + 1).view(np.int64)
            for rows in slices_by_size(np.diff(chunk_offsets), _TOKENS_PER_READ):
                offsets = chunk_offsets[rows.start : rows.stop + 1]
                ids = binary_column(
                    self._read(offsets[0], offsets[-1]).astype("<u4"),
                    offsets - offsets[0],
                )
                starts = base_offset + offsets[:-1]
                n_tokens = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": starts,
                        "n_tokens": n_tokens,
                        "ids": ids,
                    }
                )

    def _read(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._source.read_at(int(stop - start) * width, int(start) * width),
            self._id_type,
        )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], bytes_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(file_index, batch)`` pairs, assigning each document to a file by its starting byte offset."""
    n_bytes = 0
    for batch in batches:
        offsets = raw_bytes(batch["ids"])[1]
        file_indices, first_rows, n_docs = np.unique(
            (n_bytes + offsets[:-1]) // bytes_per_file, True, return_counts=True
        )
        yield from zip(file_indices.tolist(), map(batch.slice, first_rows, n_docs))
        n_bytes += offsets[-1]


def _write_file(
    uri: str, batches: Iterable[pa.RecordBatch], bytes_per_token: int
) -> dict[str, int]:
    file_system, path = arrow_location(uri)
    file_system.create_dir(path.rpartition("/")[0])
    doc_ids, lengths = [], []
    with file_system.open_output_stream(path) as file:
        for batch in batches:
            data, byte_offsets = raw_bytes(batch["ids"])
            file.write(data)
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(byte_offsets) // bytes_per_token)
        doc_ids, offsets = np.concatenate(doc_ids), counts_to_offsets(
            np.concatenate(lengths)
        )
        offsets_start = file.tell()
        file.write(elias_fano.encode(offsets))
        doc_ids_start = file.tell()
        file.write(elias_fano.encode((doc_ids - doc_ids[0]).view(np.uint64)))
        file.write(
            struct.pack(
                _FOOTER_FORMAT,
                doc_ids[0],
                offsets_start,
                doc_ids_start,
                bytes_per_token,
                _SIGNATURE,
            )
        )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": offsets[-1],
    }
