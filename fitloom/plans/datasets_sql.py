"""DuckDB SQL reference implementations of the ``datasets`` queries."""

from fitloom.plans.tables_sql import VALID_POINTS, positions, utc_day

FEATURE_NORMS = """
SELECT wide_id, CAST(len(features) AS INTEGER) AS width,
       CASE WHEN len(list_filter(features, lambda v: isfinite(v))) = len(features)
            THEN sqrt(coalesce(list_sum(list_transform(features, lambda v: v * v)), 0)) END AS norm
FROM wide_examples
"""

NONZERO_FEATURES = f"""
SELECT * FROM (SELECT example_id, {positions("features")}, unnest(features) AS feature FROM examples)
WHERE isfinite(feature) AND feature <> 0
"""

FEED_ROW_COUNT = "SELECT count(*) AS n_rows FROM example_feed"

TARGET_SERIES_SUMMARY = """
SELECT arg_min(target, target_seq) AS first_target, arg_max(target, target_seq) AS last_target,
       min(target) AS low, max(target) AS high, max(fall) AS max_fall, coalesce(sum(stride), 0) AS path_length
FROM (
    SELECT *, max(target) OVER so_far - target AS fall, abs(target - lag(target) OVER so_far) AS stride
    FROM target_series
    WHERE isfinite(target)
    WINDOW so_far AS (ORDER BY target_seq)
)
"""

FEATURE_SUMMARY = f"""
WITH entries AS (
    SELECT pos, CASE WHEN isfinite(entry) THEN entry END AS finite
    FROM (SELECT {positions("features")}, unnest(features) AS entry FROM examples WHERE len(features) = 8)
)
SELECT CAST(place AS INTEGER) AS pos, count(finite) AS n_finite, count(entries.pos) - count(finite) AS n_bad,
       avg(finite) AS mean, var_pop(finite) AS variance, min(finite) AS low, max(finite) AS high
FROM range(8) AS places(place) LEFT JOIN entries ON entries.pos = place
GROUP BY place
"""

_LISTS = """
count(*) AS n_rows, list(example_id ORDER BY example_id) AS example_ids, list(target ORDER BY example_id) AS targets
"""

EXAMPLES_BY_SOURCE_AND_DAY = f"""
SELECT source_id, {utc_day("recorded_at")} AS recorded_day, {_LISTS} FROM examples GROUP BY source_id, recorded_day
"""

EXAMPLE_CHUNKS_BY_SOURCE_AND_DAY = f"""
SELECT source_id, recorded_day, chunk_no, {_LISTS}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY source_id, recorded_day ORDER BY example_id) - 1) // 100 AS chunk_no
    FROM (SELECT *, {utc_day("recorded_at")} AS recorded_day FROM examples)
)
GROUP BY source_id, recorded_day, chunk_no
"""

POINT_SUMS_BY_SOURCE = f"""
SELECT source_id, pos, sum(entry) AS total, count(*) AS n_points
FROM (SELECT source_id, {positions("features")}, unnest(features) AS entry FROM ({VALID_POINTS}))
GROUP BY source_id, pos
"""

EXAMPLE_POSITIONS = "SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS row_idx FROM examples"

EXAMPLES_BY_HIGH_FEATURES = """
SELECT *, row_number() OVER (ORDER BY sort_key DESC NULLS LAST, example_id) - 1 AS sort_pos
FROM (
    SELECT example_id, CAST(len(list_filter(features, lambda v: isfinite(v) AND v > 0.5)) AS INTEGER) AS sort_key
    FROM examples
)
"""

LARGEST_TARGETS = """
SELECT row_number() OVER (ORDER BY target DESC, example_id) - 1 AS sort_pos, example_id, source_id, target
FROM examples
WHERE isfinite(target)
QUALIFY sort_pos < 100
"""

FIRST_EXAMPLE = """
SELECT example_id, target, CAST(len(features) AS INTEGER) AS width FROM examples ORDER BY example_id LIMIT 1
"""

PAIRED_SERIES = """
SELECT *
FROM (SELECT row_number() OVER (ORDER BY feature_seq) - 1 AS row_idx, * FROM feature_series)
JOIN (SELECT row_number() OVER (ORDER BY target_seq) - 1 AS row_idx, * FROM target_series) USING (row_idx)
"""

LINES_IN_NATURAL_ORDER = """
SELECT file_id, line_no, line_text, row_number() OVER (ORDER BY pieces, file_id, line_no) - 1 AS sort_pos
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text, '(?s)[0-9]+|.'),
        lambda piece: CASE WHEN regexp_matches(piece, '[0-9]')
            THEN printf('0%010d%s', length(ltrim(piece, '0')), ltrim(piece, '0')) ELSE '1' || piece END
    ) AS pieces
    FROM point_lines
)
"""
