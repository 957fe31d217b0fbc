import numpy as np
import pytest

from fitloom.llm import queries, simhash
from fitloom.llm.golay import GolayCode, bit_flip_masks
from fitloom.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    compute_lsh_keys,
    simhash_groups,
)
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    cluster_fingerprints,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, column, inject_first_attempt_failure

GOLAY_CODE = GolayCode()


def have_common_key(left, right):
    return ((left[:, :, None] == right[:, None, :]) & (left[:, :, None] >= 0)).any(
        axis=(1, 2)
    )


def test_codewords_have_golay_weight_distribution():
    weight_counts = np.bincount(np.bitwise_count(GOLAY_CODE.encode(np.arange(4096))))
    expected = {0: 1, 7: 253, 8: 506, 11: 1288, 12: 1288, 15: 506, 16: 253, 23: 1}
    assert {
        weight: count for weight, count in enumerate(weight_counts) if count
    } == expected


def test_corrects_up_to_three_bit_errors():
    indices = np.arange(0, 4096, 37)[:, None]
    assert np.all(
        GOLAY_CODE.decode(GOLAY_CODE.encode(indices) ^ np.array(bit_flip_masks(23, 3)))
        == indices
    )


def test_words_within_hamming_distance_two_share_a_key():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2048) ^ GOLAY_CODE.encode(np.arange(2048) * 2)
    assert all(
        have_common_key(GOLAY_CODE.keys(words), GOLAY_CODE.keys(words ^ mask)).all()
        for mask in bit_flip_masks(23, 2)
    )
    assert set((GOLAY_CODE.keys(words) >= 0).sum(axis=1)) == {1, 6}


@pytest.mark.parametrize(("distance", "by_chance"), [(2, 0), (4, 0.002)])
def test_similar_fingerprints_share_lsh_key_and_random_ones_rarely_collide(
    distance, by_chance
):
    rng = np.random.default_rng(distance)
    masks = rng.permutation(np.array(bit_flip_masks(64, distance), np.uint64))[
        :5000
    ].view(np.int64)
    hashes = rng.integers(-(2**63), 2**63, len(masks))
    keys = compute_lsh_keys(hashes, distance, GOLAY_CODE)
    assert have_common_key(
        keys, compute_lsh_keys(hashes ^ masks, distance, GOLAY_CODE)
    ).all()
    assert have_common_key(keys[1:], keys[:-1]).mean() <= by_chance


def test_query_matches_brute_force(spark, tables_with_near_copies):
    fingerprint_by_id = {
        row["doc_id"]: support.simhash(row["text"])
        for row in plain.read(tables_with_near_copies, "documents")
    }
    expected = [
        (doc_id, f"{fingerprint_by_id[doc_id]:016x}", root)
        for doc_id, root in cluster_fingerprints(fingerprint_by_id).items()
    ]
    assert len({row[2] for row in expected}) < len(set(fingerprint_by_id.values()))
    assert_same_rows(
        queries.fingerprint_groups(spark, tables_with_near_copies).collect(), expected
    )


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprints_handle_short_texts_and_tied_bits(spark, shingle_words):
    texts = ["a", "a b", " A\tb\n", "a b c d", "a b c d e f", None, "a a a a a a a b"]
    actual = {
        key: signed % 2**64
        for key, signed in fingerprints(
            create_documents_df(spark, texts), shingle_words
        ).collect()
    }
    assert actual == {
        doc_id: support.simhash(text or "", shingle_words)
        for doc_id, text in enumerate(texts)
    }


def test_edge_case_rows_with_task_retries(odd_docs):
    rows = get_id_text_pairs(make_edge_case_rows())
    groups = cluster_fingerprints(
        {doc_id: support.simhash(text) for doc_id, text in rows}
    )
    result = simhash_groups(inject_first_attempt_failure(odd_docs)).drop("fingerprint")
    assert_same_rows(result.collect(), [(doc_id, groups[doc_id]) for doc_id, _ in rows])
    assert groups[5] == groups[4] == 3 and groups[2] == 1


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (2, 256), (2, 3), (3, 8)]
)
def test_dense_fingerprint_clusters_match_brute_force(
    spark, monkeypatch, max_distance, max_bucket
):
    rng = np.random.default_rng(0)
    fingerprint_by_id = {0: 0x8123456789ABCDEF}
    for doc_id in range(1, 300):
        mask = sum(
            1 << bit for bit in rng.choice(64, rng.integers(5), replace=False).tolist()
        )
        fingerprint_by_id[doc_id] = fingerprint_by_id[rng.integers(doc_id)] ^ mask
    signed = np.array(list(fingerprint_by_id.values()), np.uint64).view(np.int64)
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprint_by_id, signed), "doc_id bigint, fingerprint bigint"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    result = simhash_groups(
        fingerprints_df, max_distance=max_distance, max_bucket=max_bucket
    ).drop("fingerprint")
    assert dict(result.collect()) == cluster_fingerprints(
        fingerprint_by_id, max_distance
    )


def test_keeps_first_near_duplicate(spark):
    text = generate_text(4000, 0)
    docs = create_documents_df(
        spark,
        [
            generate_text(4000, 1),
            f"{text} added",
            text,
            f"added {text}",
            generate_text(4000, 2),
        ],
    )
    assert sorted(column(drop_near_duplicates(docs), "doc_id")) == [0, 1, 4]


def test_empty_input_and_unsupported_max_distance(no_docs):
    assert simhash_groups(no_docs).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash_groups(no_docs, max_distance=5)
