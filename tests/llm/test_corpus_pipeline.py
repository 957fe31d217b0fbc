import sys
import zlib

import pytest

import corpus_pipeline
from fitloom.jobs.outputs import read_output
from fitloom.llm import recipe
from fitloom.workspace import materialize
from tests import brute_force as plain
from tests.llm.support import (
    BYTE_BPE,
    serialize_token_ids,
    count_sequences,
    cluster_fingerprints,
    lower_ascii,
    simhash,
    encode_text,
    split_words,
)
from tests.support import column

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(tables_with_near_copies):
    return tables_with_near_copies


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return each pipeline stage's output, keyed by stage name."""
    df = recipe.load(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in STAGES.items():
        df = stage_outputs[name] = materialize(stage(spark, df, folder))
    return stage_outputs


def collect_texts_by_id(docs_df):
    return dict(docs_df.select("doc_id", "text").collect())


def test_quality_filter_matches_labels(results, folder):
    retained_docs = collect_texts_by_id(results["quality"])
    labels = plain.read(folder, "labels")
    assert sum(
        (row["doc_id"] in retained_docs) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)


def test_dedup_keeps_one_document_per_duplicate_group(results):
    filtered = collect_texts_by_id(results["quality"])
    deduped = collect_texts_by_id(results["exact_dedup"])
    assert (
        set(deduped)
        == set(
            {
                lower_ascii(filtered[doc_id]): doc_id for doc_id in sorted(filtered)
            }.values()
        )
        != set(filtered)
    )
    components = cluster_fingerprints(
        {doc_id: simhash(text) for doc_id, text in deduped.items()}
    )
    assert (
        set(collect_texts_by_id(results["simhash_dedup"]))
        == set(components.values())
        != set(deduped)
    )


def test_mixing_samples_configured_fraction_of_deduplicated_corpus(results):
    deduped = collect_texts_by_id(results["simhash_dedup"])
    mixed = collect_texts_by_id(results["mixing"])
    n_deduped, n_mixed = (
        sum(len(split_words(text)) for text in docs.values())
        for docs in (deduped, mixed)
    )
    assert mixed.items() < deduped.items() and n_mixed / n_deduped == pytest.approx(
        recipe.KEEP_FRACTION, abs=0.08
    )


def test_packed_tokens_match_mixed_documents(results):
    chunks = results["packing"].orderBy("piece").collect()
    tokens_by_doc = {}
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        tokens_by_doc[chunk.doc_id] = tokens_by_doc.get(chunk.doc_id, b"") + chunk.ids
    assert tokens_by_doc == {
        doc_id: serialize_token_ids([*encode_text(BYTE_BPE, text), 0])
        for doc_id, text in collect_texts_by_id(results["mixing"]).items()
    }
    assert (
        count_sequences(chunks, 2048)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 2048
    )


def test_cli_output_matches_packed_sequences(
    spark, results, folder, output, monkeypatch
):
    monkeypatch.setattr(sys, "argv", ["corpus_pipeline.py", folder, output])
    corpus_pipeline.main()
    published = column(
        read_output(spark, output, "sequences").orderBy("sequence_id"), "ids"
    )
    assert b"".join(published) == b"".join(
        column(results["packing"].orderBy("sequence_id", "offset"), "ids")
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name
):
    result_df = STAGES[name](spark, odd_docs, folder)
    output_rows = result_df.collect()
    input_rows = odd_docs.collect()
    if name == "packing":
        assert {row.doc_id for row in output_rows} == {
            row.doc_id for row in input_rows
        } - {None}
    else:
        assert (
            result_df.dtypes == odd_docs.dtypes
            and output_rows
            and all(row in input_rows for row in output_rows)
        )
    assert STAGES[name](spark, no_docs, folder).collect() == []
