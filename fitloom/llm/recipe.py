"""Input tables and operator settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fitloom.llm.mixing import compute_document_metadata, compute_sampling_probabilities
from fitloom.llm.raking import Axis
from fitloom.llm.tokenization import resolve_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.95
N_SHARDS = 8
WINDOW_WORDS = 20
KEEP_FRACTION = 0.6
N_TOPICS = 8
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Documents have ``source`` and ``lang`` columns in addition to id and text."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns for documents without a URL."""
    return col("source"), col("lang")


def mixing_axes() -> list[Axis]:
    """Return mixture axes that give languages fixed shares and downweight large topics and sources."""
    return [
        Axis("topic", col("topic"), power=0.7),
        Axis("lang", col("lang"), weights=LANGUAGE_WEIGHTS),
        Axis("source", col("source"), power=0.5),
    ]


def compute_mixture_probabilities(docs: DataFrame) -> DataFrame:
    """Compute document sampling probabilities for :func:`mixing_axes`, counting tokens with the packing tokenizer."""
    metadata = compute_document_metadata(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), N_TOPICS
    )
    return compute_sampling_probabilities(
        metadata, mixing_axes(), col("n_tokens"), KEEP_FRACTION
    )


def is_held_out() -> Column:
    """Return a predicate for the 10% of documents held out from language model training."""
    return crc32(col("doc_id").cast("string")) % 10 == 0
