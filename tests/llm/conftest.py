import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    get_id_text_pairs,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, make_edge_case_rows(), DOCUMENTS_SCHEMA
        ).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def corpus(tables):
    """Return the (doc_id, text) pairs of the realistic documents, sorted by ID."""
    return get_id_text_pairs(
        (row["doc_id"], row["text"]) for row in plain.read(tables, "documents")
    )


@pytest.fixture(scope="session")
def tables_with_near_copies(tables, tmp_path_factory):
    """Write the realistic documents and labels, plus a near-duplicate (one extra word) of every tenth document."""
    folder = tmp_path_factory.mktemp("near")
    rows = plain.read(tables, "documents")
    near_duplicates = [
        row | {"doc_id": row["doc_id"] + 10**6, "text": f"{row['text']} more"}
        for row in rows[::10]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + near_duplicates), folder / "documents.parquet"
    )
    pq.write_table(pq.read_table(f"{tables}/labels.parquet"), folder / "labels.parquet")
    return str(folder)
