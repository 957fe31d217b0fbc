"""DuckDB SQL reference implementations of the ``clustering`` queries."""

from fitloom.plans.tables_sql import (
    VALID_CENTERS,
    VALID_POINTS,
    aggregate_per_position,
    is_vector,
    positions,
)

_POINTS = f"SELECT 0 AS run, * FROM ({VALID_POINTS})"
_CENTERS = f"SELECT 0 AS run, * FROM ({VALID_CENTERS})"
_COORDINATES = (
    f"cluster_id, {positions('center')}, unnest(center) AS coordinate, n_points"
)


def lloyd_cte(
    points_sql: str = _POINTS,
    centers_sql: str = _CENTERS,
    width: int = 16,
    n_rounds: int = 5,
) -> str:
    """Build a WITH clause that runs Lloyd's algorithm for each ``run``, starting from ``centers_sql``.

    ``points_sql`` must provide ``run``, ``point_id`` and ``features``. ``won_<n>`` holds the cluster assignments and
    distances for iteration n, and ``centers_<n>`` the updated centers. An extra ``won_<n_rounds + 1>`` CTE assigns
    the points to the final centers.
    """
    ctes = [
        f"members AS MATERIALIZED ({points_sql})",
        f"centers_0 AS MATERIALIZED ({centers_sql})",
    ]
    for n in range(1, n_rounds + 2):
        ctes.append(f"""
        won_{n} AS MATERIALIZED (
            SELECT members.*, cluster_id, list_distance(features, center) AS distance
            FROM members JOIN centers_{n - 1} USING (run)
            QUALIFY row_number() OVER (PARTITION BY run, point_id ORDER BY distance, cluster_id) = 1
        ),
        centers_{n} AS MATERIALIZED (
            SELECT run, cluster_id, {aggregate_per_position("avg(features[{}])", width)} AS center, count(*) AS n_points
            FROM won_{n} GROUP BY run, cluster_id
        )""")
    return "WITH " + ",".join(ctes)


CENTER_DISTANCES = f"""
SELECT point_id, cluster_id, list_distance(features, center) AS distance FROM ({VALID_POINTS}), ({VALID_CENTERS})
"""

CLUSTER_MEMBERS = f"{lloyd_cte(n_rounds=0)} SELECT * FROM won_1"

NEAREST_CENTERS = f"SELECT point_id, cluster_id, distance FROM points LEFT JOIN ({CLUSTER_MEMBERS}) USING (point_id)"

CENTROIDS = f"""
SELECT cluster_id, pos, avg(entry) AS coordinate, stddev_pop(entry) AS spread, count(*) AS n_points
FROM (SELECT cluster_id, {positions("features")}, unnest(features) AS entry FROM ({CLUSTER_MEMBERS}))
GROUP BY cluster_id, pos
"""

FITTED_CENTERS = f"{lloyd_cte()} SELECT {_COORDINATES} FROM centers_5"

CENTERS_BY_ROUND = lloyd_cte() + " UNION ALL ".join(
    f"SELECT {n} AS round_no, {_COORDINATES} FROM centers_{n}" for n in range(1, 6)
)

_ASSIGNMENTS_BY_ROUND = " UNION ALL ".join(
    f"SELECT {n} AS round_no, point_id, cluster_id, distance FROM won_{n}"
    for n in range(1, 31)
)

CONVERGENCE_PROGRESS = f"""
{lloyd_cte(n_rounds=29)},
progress AS (
    SELECT round_no, CAST(count(DISTINCT cluster_id) AS INTEGER) AS n_clusters, count(*) FILTER (moved) AS n_moved,
           sum(distance * distance) AS inertia, 100 * n_moved <= count(*) AS is_stable
    FROM (
        SELECT *, cluster_id IS DISTINCT FROM lag(cluster_id) OVER (PARTITION BY point_id ORDER BY round_no) AS moved
        FROM ({_ASSIGNMENTS_BY_ROUND})
    )
    GROUP BY round_no
)
SELECT round_no, n_clusters, n_moved, inertia
FROM progress
QUALIFY round_no <= coalesce(min(round_no) FILTER (is_stable) OVER (), 30)
"""

_POINTS_FOR_EACH_K = f"SELECT unnest([2, 4, 8, 12]) AS run, * FROM ({VALID_POINTS})"
_FIRST_K_CENTERS = f"""
SELECT * FROM (SELECT unnest([2, 4, 8, 12]) AS run, * FROM ({VALID_CENTERS}))
QUALIFY row_number() OVER (PARTITION BY run ORDER BY cluster_id) <= run
"""

FITS_BY_CLUSTER_COUNT = f"""
{lloyd_cte(_POINTS_FOR_EACH_K, _FIRST_K_CENTERS)}
SELECT run AS k, CAST(count(*) AS INTEGER) AS n_clusters, min(n_points) AS smallest, max(n_points) AS largest, inertia
FROM centers_5 JOIN (SELECT run, sum(distance * distance) AS inertia FROM won_6 GROUP BY run) USING (run)
GROUP BY run, inertia
"""

_POINTS_BY_SOURCE = (
    f"SELECT source_id AS run, * FROM ({VALID_POINTS}) WHERE source_id IS NOT NULL"
)
_FIRST_TWO_POINTS = """
SELECT run, row_number() OVER (PARTITION BY run ORDER BY point_id) - 1 AS cluster_id, features AS center
FROM members QUALIFY cluster_id < 2
"""

CENTERS_BY_SOURCE = f"""
{lloyd_cte(_POINTS_BY_SOURCE, _FIRST_TWO_POINTS)} SELECT run AS source_id, {_COORDINATES} FROM centers_5
"""

FITTED_LABELS = (
    f"{lloyd_cte()} SELECT point_id, source_id, cluster_id, distance FROM won_6"
)

OUTLIERS = f"""
{lloyd_cte()}
SELECT point_id, cluster_id, distance, avg(distance) OVER (PARTITION BY cluster_id) AS mean_distance
FROM won_6
QUALIFY distance > 2 * mean_distance
"""

EXEMPLARS = f"""
SELECT cluster_id, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id) AS INTEGER) AS place,
       point_id, distance
FROM ({CLUSTER_MEMBERS})
QUALIFY place <= 5
"""

# Brute force over all pairs of points, so only suitable for small tables.
SILHOUETTES = f"""
WITH labelled AS MATERIALIZED ({CLUSTER_MEMBERS}),
gaps AS (
    SELECT one.point_id, one.cluster_id, other.cluster_id AS other_id,
           avg(list_distance(one.features, other.features) ** 2) AS gap
    FROM labelled AS one LEFT JOIN labelled AS other ON one.point_id <> other.point_id
    GROUP BY ALL
),
scores AS (
    SELECT cluster_id, min(gap) FILTER (other_id = cluster_id) AS a, min(gap) FILTER (other_id <> cluster_id) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM gaps GROUP BY point_id, cluster_id
)
SELECT cluster_id, count(*) AS n_points, avg(score) AS silhouette, count(*) FILTER (score < 0) AS n_misplaced
FROM scores GROUP BY cluster_id
"""

_EMBEDDINGS = f"""
SELECT 0 AS run, vec_id AS point_id, label, embedding::DOUBLE[] AS features
FROM embeddings WHERE {is_vector("embedding", 64)}
"""
_LABEL_MEANS = f"""
SELECT run, label::BIGINT AS cluster_id, {aggregate_per_position("avg(features[{}])", 64)} AS center
FROM members WHERE label IS NOT NULL GROUP BY run, label
"""

LABELS_BY_CLUSTER = f"""
{lloyd_cte(_EMBEDDINGS, _LABEL_MEANS, width=64)}
SELECT cluster_id, label, count(*) AS n_points, count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
FROM won_5 GROUP BY cluster_id, label
"""
