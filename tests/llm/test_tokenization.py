from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fitloom.llm import tokenization
from fitloom.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.support import BYTE_BPE, WORD_BPE, generate_text, encode_text

# Text fragments that exercise pre-tokenization, case folding and Unicode accent composition.
EDGE_CASE_FRAGMENTS = [
    *"ab Z'.,!\n\t\r\x0b\x1c1éΣİ漢🙂 \u0085 　́«€",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def encode_texts(text_encoder, texts, end_id=None):
    ids, counts = text_encoder.encode(pa.array(texts, pa.string()), end_id)
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_texts(encoder(name), texts, end_id=7) == [
        [*encode_text(name, text), 7] for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_MEMO_BYTES", 100)
    for text in (generate_text(300, 0), generate_text(300, 1), generate_text(300, 0)):
        assert encode_texts(encoder(BYTE_BPE), [text]) == [encode_text(BYTE_BPE, text)]


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    # Synthetic vocabulary for this test.
    tokenizer = Tokenizer(
        models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    )
    assert encode_texts(Encoder(tokenizer.to_str()), ["a a", ""]) == [[3], []]


def test_supports_vocabulary_without_word_boundary_markers():
    # Synthetic vocabulary for this test.
    tokenizer = Tokenizer(
        models.WordPiece({"[UNK]": 0, "ab": 1, "##c": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    assert encode_texts(Encoder(tokenizer.to_str()), ["ab abc x abcc."]) == [
        [1, 1, 2, 0, 1, 2, 2, 0]
    ]


def test_resolve_tokenizer_path_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(BYTE_BPE)
