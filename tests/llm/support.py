"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros
from tokenizers import Tokenizer

from fitloom.llm.tokenization import resolve_tokenizer_path
from fitloom.sources.small_tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "kept keep_id digest hash suspect fingerprint component_id node key quality label host path evidence probability "
    "n_tokens label_0 factor_0 doc bucket task identity shard slot piece start length ids offset sequence_id training "
    "block_id words count score cell stretch row number fork differs same_speaker _salt _row _range _key0 "
    "variant spans settled n n_words n_removed term group item value rank cuts form n_units topic profile features"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    n_words: int, seed: int, syllables: str = "ba do ki lu me no ra su te vi"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = np.random.default_rng(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choice(syllable_list, length))
        for length in rng.choice([1, 2, 3, 4], n_words)
    ]
    return " ".join(
        f"{word}." if i % 11 == 10 else word for i, word in enumerate(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, extreme IDs, ties and a duplicate."""
    return [
        (1, generate_text(40, 1), "en", "a"),
        (1, generate_text(40, 1), "en", "a"),
        (2, generate_text(40, 1).upper(), "en", "b"),
        (3, None, None, None),
        (4, "", "de", "a"),
        (5, " \t\n\x0b\x0c\r", "de", None),
        (6, generate_text(3000, 2) * 20, "fr", "a"),
        (7, "one", None, "b"),
        (8, "École ΟΔΟΣ 漢字 🙂 <|endoftext|> \x00", "fr", "b"),
        (9, "école οδοσ 漢字 🙂 <|endoftext|> \x00", "fr", "b"),
        (-(2**63), generate_text(30, 3), "es", "c"),
        (2**63 - 1, generate_text(30, 4), "es", "c"),
        (None, generate_text(30, 5), "en", "a"),
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    return df.withColumns(
        {
            **conflicting,
            "a map": expr("map('k', 1.5)"),
            "seen.at": timestamp_micros(lit(1)),
        }
    )


def get_id_text_pairs(rows: Iterable[Sequence]) -> list[tuple[int, str]]:
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]


def lower_ascii(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    loaded_tokenizer.encode_special_tokens = True
    return loaded_tokenizer


def encode_text(name: str, text: str) -> list[int]:
    return tokenizer(name).encode(text, add_special_tokens=False).ids


def serialize_token_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def simhash(text: str, shingle_size: int = 3) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(
    hashes: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Group fingerprints into connected components by pairwise Hamming distance."""
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return find_connected_components(hashes, edges)


def count_sequences(packed_rows: Iterable[Row], max_length: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within ``max_length``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)
