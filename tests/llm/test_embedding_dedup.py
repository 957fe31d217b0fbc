import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.llm import queries
from fitloom.llm.embedding_dedup import embedding_duplicates
from fitloom.llm.lattice import ROOTS, LatticeHash, nearest_e8_points
from fitloom.llm.sketches import distance_bound_factors, sketch_vectors
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
    measured_work,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_correlated_vectors(n_vectors, width, cosine, rng):
    """Generate unit vectors whose pairwise cosine similarity is approximately ``cosine``."""
    shared = units(rng.normal(size=(1, width)))
    noise = units(rng.normal(size=(n_vectors, width)))
    return units(np.sqrt(cosine) * shared + np.sqrt(1.001 - cosine) * noise)


def compute_expected_dedup_rows(ids, vectors):
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = find_connected_components(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    return [
        (vec_id, int(edges.sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, edges in zip(ids, adjacency)
    ]


def test_decoding_returns_nearest_lattice_point():
    blocks = np.random.default_rng(0).normal(0, 3, (5000, 8))
    points = nearest_e8_points(blocks)
    assert np.all(points.sum(axis=1) % 2 == 0) and np.all(
        points % 1 == points[:, :1] % 1
    )
    # A lattice point is the nearest if no step along a root vector reduces the distance.
    assert len(ROOTS) == 240 and np.all((blocks - points) @ ROOTS.T <= 1)


@pytest.mark.parametrize(
    ("n_vectors", "width", "cosine", "typical"),
    [
        (10**4, 3, 0.95, 0),
        (10**10, 64, 0.95, 0),
        (10**6, 300, 0.9, 0),
        (10**6, 64, 0.95, 0.8),
    ],
)
def test_tuned_lsh_finds_pairs_at_threshold_with_few_false_collisions(
    n_vectors, width, cosine, typical
):
    rng = np.random.default_rng(1)
    sample, vectors = np.split(make_correlated_vectors(800, width, typical, rng), [500])
    lattice = LatticeHash.tuned(sample, n_vectors, cosine, recall=0.99)
    batches = vectors, make_vectors_at_cosine(vectors, cosine, rng)
    cells, neighbor_cells = (
        lattice.cells(batch, lattice.projection(width)) for batch in batches
    )
    assert (
        np.mean(
            [np.isin(left, right).any() for left, right in zip(cells, neighbor_cells)]
        )
        >= 0.96
    )
    cell_sizes = np.unique(cells, return_counts=True)[1]
    estimated_collisions = (
        n_vectors * (cell_sizes @ (cell_sizes - 1)) / cells.size / len(vectors)
    )
    assert width < 8 or estimated_collisions < 2000


@pytest.mark.parametrize("width", [1, 7, 64, 768])
def test_sketches_prune_distant_pairs_without_false_negatives(width):
    rng = np.random.default_rng(4)
    vectors, offsets = (
        units(rng.standard_cauchy((200, width)) ** power) for power in (1, 3)
    )
    left, right = distance_bound_factors(
        sketch_vectors(np.vstack([vectors, vectors + 0.3 * offsets, 0 * vectors])), 0.3
    )
    assert np.all(np.diag(left[:200] @ right[200:400].T) >= 0) and np.all(
        left[400:] @ right[400:].T >= 0
    )
    left, right = distance_bound_factors(
        sketch_vectors(make_correlated_vectors(200, width, 0.5, rng)), 0.3
    )
    assert width < 8 or np.sum(left @ right.T >= 0) == 200


def test_query_matches_brute_force(spark, tables, tmp_path):
    rng = np.random.default_rng(5)
    originals = np.array(
        list(plain.read_valid_vectors(tables, "embeddings", "embedding", 64).values())
    )
    # Add synthetic near-duplicates.
    near_duplicates = [
        make_vectors_at_cosine(units(originals[::step]), cosine, rng)
        for step, cosine in [(3, 0.99), (5, 0.96), (7, 0.94)]
    ]
    vectors = np.vstack([originals, *near_duplicates]).astype(np.float32)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = compute_expected_dedup_rows(range(len(vectors)), vectors.astype(float))
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)).collect(), expected)
    assert sum(n_links for _, n_links, *_ in expected) > len(originals)


def test_correlated_vectors_shuffle_less_than_twice_as_much_as_uncorrelated(spark):
    def measure_shuffle_bytes(cosine):
        vectors = make_correlated_vectors(4000, 64, cosine, np.random.default_rng(6))
        with measured_work(spark) as metrics:
            assert not any(
                column(
                    embedding_duplicates(
                        create_small_dataframe(
                            spark, enumerate(vectors), EMBEDDINGS_SCHEMA
                        )
                    ),
                    "n_links",
                )
            )
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(0.8) < 2 * measure_shuffle_bytes(0)


@pytest.mark.parametrize("tile_rows", [25, 768])
def test_deduplicates_clusters_chains_and_exact_duplicates_with_task_retries(
    spark, tile_rows
):
    rng = np.random.default_rng(2)
    base_vectors = units(rng.normal(size=(200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    dense_cluster = make_vectors_at_cosine(base_vectors[[1] * 90], 0.99, rng)
    duplicates = [dense_cluster[:5], 3 * base_vectors[2:9], base_vectors[[9] * 60]]
    vectors = rng.permutation(
        np.vstack([base_vectors, *chain, dense_cluster, *duplicates])
    )
    embeddings_df = inject_first_attempt_failure(
        create_small_dataframe(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    )
    result_df = embedding_duplicates(embeddings_df, tile_rows=tile_rows)
    assert_same_rows(
        result_df.collect(), compute_expected_dedup_rows(range(len(vectors)), vectors)
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(3)
    vectors = units(rng.normal(size=(1000, 64)))
    neighbors = [
        make_vectors_at_cosine(vectors[:500], 0.95 + 1e-9, rng),
        make_vectors_at_cosine(vectors[500:], 0.95 - 1e-9, rng),
    ]
    result_df = embedding_duplicates(
        create_small_dataframe(
            spark, enumerate(np.vstack([vectors, *neighbors])), EMBEDDINGS_SCHEMA
        )
    )
    n_links = np.array(column(result_df.orderBy("vec_id"), "n_links"))
    assert n_links[:500].mean() >= 0.99 and not n_links[500:1000].any()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [INF, 1], [-INF, 1]] * 2
    valid_rows = [
        (20, [1, 1]),
        (20, [1, 1]),
        (21, [1e300, 1e300]),
        (22, [1e-310, 1e-310]),
        (23, [1, 1, 0]),
        (24, [-1, -1]),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1, 1])],
            EMBEDDINGS_SCHEMA,
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 23, 24]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]
    assert_same_rows(embedding_duplicates(embeddings_df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_duplicates(
            create_small_dataframe(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
