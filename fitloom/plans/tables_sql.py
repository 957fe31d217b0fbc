"""DuckDB SQL for selecting valid rows from the input tables, shared by the other ``*_sql`` modules."""


def is_vector(column: str, width: int) -> str:
    return f"len({column}) = {width} AND len(list_filter({column}, lambda v: isfinite(v))) = {width}"


def select_valid_vectors(table: str, column: str, width: int) -> str:
    # DuckDB's vector functions reject nulls even in filtered-out rows unless the list is rebuilt.
    rebuilt_column = f"list_filter({column}, lambda v: isfinite(v)) AS {column}"
    return f"SELECT * REPLACE ({rebuilt_column}) FROM {table} WHERE {is_vector(column, width)}"


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def aggregate_per_position(agg_template: str, width: int) -> str:
    """Build a SQL list of per-position aggregates, replacing ``{}`` in ``agg_template`` with the 1-based index."""
    return "[" + ", ".join(agg_template.format(pos + 1) for pos in range(width)) + "]"


def positions(vector: str) -> str:
    """Build the expression for the 0-based ``pos`` column that accompanies ``unnest(vector)``."""
    return f"CAST(generate_subscripts({vector}, 1) - 1 AS INTEGER) AS pos"


WITH_INTERCEPT = "list_prepend(1::DOUBLE, features)"
IS_VALID_EXAMPLE = f"isfinite(target) AND {is_vector('features', 8)}"

TRAINING_EXAMPLES = (
    f"SELECT *, {WITH_INTERCEPT} AS x FROM examples WHERE {IS_VALID_EXAMPLE}"
)

NUMBERED_EXAMPLES = f"SELECT *, row_number() OVER (ORDER BY example_id) - 1 AS row_idx FROM ({TRAINING_EXAMPLES})"

BLOCK_ENTRIES = """
SELECT block_id, CAST(generate_subscripts(targets, 1) - 1 AS INTEGER) AS row_no,
       unnest(targets) AS target, unnest(features) AS features
FROM example_blocks
WHERE len(targets) = len(example_blocks.features)
"""

BLOCK_EXAMPLES = (
    f"SELECT *, {WITH_INTERCEPT} AS x FROM ({BLOCK_ENTRIES}) WHERE {IS_VALID_EXAMPLE}"
)

TRIAL_MODELS = select_valid_vectors("trial_weights", "weights", 9)

VALID_POINTS = select_valid_vectors("points", "features", 16)

VALID_CENTERS = select_valid_vectors("start_centers", "center", 16)
