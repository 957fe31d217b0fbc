"""DuckDB SQL for the expected results of the ``preparation`` queries."""

from fitloom.plans.tables_sql import (
    BLOCK_ENTRIES,
    NUMBERED_EXAMPLES,
    TRAINING_EXAMPLES,
    is_vector,
)

VALIDATION_STATUS_BY_SOURCE = f"""
SELECT source_id,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 8 THEN 'wrong_width'
            WHEN NOT ({is_vector("features", 8)}) THEN 'bad_feature'
            WHEN target IS NULL THEN 'no_target'
            WHEN NOT isfinite(target) THEN 'bad_target'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, min(example_id) AS first_example_id
FROM examples
GROUP BY source_id, verdict
"""

ASSEMBLED_EXAMPLES = (
    f"SELECT example_id, target, x AS features FROM ({TRAINING_EXAMPLES})"
)

PACKED_BLOCKS = f"""
SELECT block_no, count(*) AS n_rows, list(target ORDER BY row_idx) AS targets, list(x ORDER BY row_idx) AS features
FROM (SELECT *, row_idx % greatest(1, count(*) OVER () // 10) AS block_no FROM ({NUMBERED_EXAMPLES}))
GROUP BY block_no
"""

UNPACKED_BLOCKS = BLOCK_ENTRIES

BLOCKS_SHAPE = """
SELECT count(*) AS n_blocks, CAST(coalesce(sum(len(targets)), 0) AS BIGINT) AS n_examples,
       CAST(min(list_min(widths)) AS INTEGER) AS min_width, CAST(max(list_max(widths)) AS INTEGER) AS max_width,
       count(*) FILTER (targets IS NULL OR features IS NULL OR len(targets) <> len(features)) AS n_broken
FROM (SELECT *, list_transform(features, lambda entry: len(entry)) AS widths FROM example_blocks)
"""
