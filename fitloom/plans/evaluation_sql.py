"""DuckDB SQL for the expected results of the ``evaluation`` queries."""

from fitloom.plans.regression_sql import descent_cte
from fitloom.plans.tables_sql import (
    BLOCK_EXAMPLES,
    NUMBERED_EXAMPLES,
    TRAINING_EXAMPLES,
    TRIAL_MODELS,
    WITH_INTERCEPT,
    aggregate_per_position,
    is_vector,
    positions,
)


def _residuals(examples_sql: str) -> str:
    return f"SELECT *, list_dot_product(x, weights) - target AS r FROM ({examples_sql}), ({TRIAL_MODELS})"


MODEL_COSTS = f"""
SELECT model_id, count(*) AS n_examples, avg(r * r) / 2 AS cost FROM ({_residuals(TRAINING_EXAMPLES)}) GROUP BY model_id
"""

MODEL_GRADIENTS = f"""
SELECT model_id, {positions("sums")}, unnest(sums) AS gradient
FROM (
    SELECT model_id, {aggregate_per_position("coalesce(sum(r * x[{}]), 0)", 9)} AS sums
    FROM ({TRIAL_MODELS}) LEFT JOIN ({_residuals(BLOCK_EXAMPLES)}) USING (model_id)
    GROUP BY model_id
)
"""

RESIDUALS_BY_SOURCE = f"""
SELECT model_id, source_id, count(*) AS n_examples, avg(r) AS mean_residual, avg(r * r) / 2 AS cost,
       first(example_id ORDER BY abs(r) DESC, example_id) AS worst_example_id
FROM ({_residuals(TRAINING_EXAMPLES)})
GROUP BY model_id, source_id
"""

_VALID_SETTINGS = """
SELECT * FROM (
    SELECT setting_id AS run, lower(trim(optimizer, ' ')) AS rule, coalesce(alpha, 0.1) AS rate,
           coalesce(momentum, 0) AS momentum, n_steps
    FROM train_settings
)
WHERE rule IN ('sgd', 'adagrad') AND n_steps >= 0 AND isfinite(rate) AND isfinite(momentum)
"""

COST_BY_SETTING = f"""
{descent_cte(f"SELECT run, x, target FROM ({TRAINING_EXAMPLES}), ({_VALID_SETTINGS})", _VALID_SETTINGS)}
SELECT setting_id, runs.run IS NOT NULL AS is_valid, CASE WHEN isfinite(cost) THEN cost END AS cost
FROM train_settings LEFT JOIN runs ON runs.run = setting_id LEFT JOIN fitted ON fitted.run = setting_id
"""

_TRAINING_FOLDS = f"SELECT run, x, target FROM ({NUMBERED_EXAMPLES}) JOIN range(5) AS folds(run) ON row_idx % 5 <> run"

COST_BY_FOLD = f"""
{descent_cte(_TRAINING_FOLDS)}
SELECT CAST(run AS INTEGER) AS fold, n AS n_train, count(*) AS n_test, cost AS train_cost,
       avg((list_dot_product(x, w) - target) ** 2) / 2 AS test_cost
FROM fitted JOIN ({NUMBERED_EXAMPLES}) ON row_idx % 5 = run
GROUP BY run, n, cost
"""

CURRENT_VERSIONS = """
SELECT example_id, message_id, withdrawn, target, features
FROM example_feed
QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY recorded_at DESC NULLS LAST, message_id DESC) = 1
UNION ALL
SELECT example_id, NULL, false, target, features FROM examples ANTI JOIN example_feed USING (example_id)
"""

CURRENT_PREDICTIONS = f"""
SELECT model_id, example_id, message_id, list_dot_product({WITH_INTERCEPT}, weights) AS prediction
FROM ({CURRENT_VERSIONS}), ({TRIAL_MODELS})
WHERE NOT withdrawn AND {is_vector("features", 8)}
"""
