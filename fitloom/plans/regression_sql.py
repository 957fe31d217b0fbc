"""DuckDB SQL for the expected results of the ``regression`` queries. Each step is computed directly from the rows."""

from fitloom.plans.clustering_sql import lloyd_cte
from fitloom.plans.datasets_sql import PAIRED_SERIES
from fitloom.plans.tables_sql import (
    BLOCK_EXAMPLES,
    TRAINING_EXAMPLES,
    WITH_INTERCEPT,
    aggregate_per_position,
    is_vector,
    positions,
)

_SQUARED = ("(prediction - target) ** 2 / 2", "prediction - target")
_HUBER = (
    "if(abs(prediction - target) <= 1, (prediction - target) ** 2 / 2, abs(prediction - target) - 0.5)",
    "greatest(-1, least(1, prediction - target))",
)
_LOGISTIC = (
    "-ln(if(target = 1, 1 / (1 + exp(-prediction)), 1 / (1 + exp(prediction))))",
    "1 / (1 + exp(-prediction)) - target",
)


def uniform_run_settings(
    rule: str = "sgd", rate: float = 1.0, n_steps: int = 50
) -> str:
    """Build a query that assigns the same hyperparameters to every run that has training rows."""
    return f"""
    SELECT DISTINCT run, '{rule}' AS rule, {rate}::DOUBLE AS rate, 0.9::DOUBLE AS momentum, {n_steps} AS n_steps
    FROM training
    """


def descent_cte(
    training_sql: str,
    runs_sql: str = uniform_run_settings(),
    width: int = 9,
    loss: tuple[str, str] = _SQUARED,
    start: float = 0.0,
) -> str:
    """Build a WITH clause that trains one model per run in ``runs_sql`` by gradient descent.

    ``training_sql`` supplies each run's ``(run, x, target)`` rows. The ``history`` CTE contains every step of every
    run, and ``measured`` contains the cost and gradient at each step's updated weights.
    """
    loss_expr, derivative_expr = loss

    def build_evaluation_sql(states_sql: str) -> str:
        return f"""
        SELECT run, step, any_value(w) AS w, any_value(delta) AS delta, any_value(squares) AS squares,
               count(*) AS n, avg(loss) AS cost, {aggregate_per_position("sum(slope * x[{}])", width)} AS gradient
        FROM (
            SELECT run, step, w, delta, squares, x, list_dot_product(x, w) AS prediction,
                   {loss_expr} AS loss, {derivative_expr} AS slope
            FROM ({states_sql}) JOIN training USING (run)
        )
        GROUP BY run, step
        """

    def fill_vector(value: float) -> str:
        return f"list_resize([]::DOUBLE[], {width}, {value}::DOUBLE)"

    return f"""
    WITH RECURSIVE training AS MATERIALIZED ({training_sql}),
    runs AS MATERIALIZED ({runs_sql}),
    history(run, step, w, delta, squares, n, cost, gradient) AS (
        SELECT run, 0, {fill_vector(start)}, {fill_vector(0)}, {fill_vector(0)}, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE[] FROM runs
        UNION ALL
        SELECT run, step + 1,
               list_transform(s, lambda v, i: w[i] - v + momentum * delta[i]),
               list_transform(s, lambda v, i: momentum * delta[i] - v),
               list_transform(s, lambda v, i: squares[i] + if(rule = 'adagrad', v, g[i]) ** 2),
               n, cost, gradient
        FROM (
            SELECT *, list_transform(g, lambda v, i: rate * v / CASE rule
                WHEN 'constant' THEN 1
                WHEN 'sgd' THEN sqrt(step + 1)
                WHEN 'adagrad' THEN sqrt(2 + squares[i])
                ELSE sqrt(squares[i] + v * v) + 1e-8 END) AS s
            FROM (
                SELECT *, list_transform(gradient, lambda v: if(rule = 'adagrad_standard_summed', v, v / n)) AS g
                FROM ({build_evaluation_sql("SELECT history.* FROM history JOIN runs USING (run) WHERE step < n_steps")})
                JOIN runs USING (run)
            )
        )
    ),
    measured AS ({build_evaluation_sql("SELECT * FROM history")}),
    fitted AS ({build_evaluation_sql("SELECT history.* FROM history JOIN runs USING (run) WHERE step = n_steps")})
    """


def _as_single_run(examples_sql: str) -> str:
    return f"SELECT 0 AS run, x, target FROM ({examples_sql})"


_EXAMPLES_RUN = _as_single_run(TRAINING_EXAMPLES)
_BLOCKS_RUN = _as_single_run(BLOCK_EXAMPLES)
_WEIGHTS = f"{positions('w')}, unnest(w) AS weight, n AS n_examples, cost"
_HISTORY = f"""
SELECT step, {positions("w")}, n AS batch_rows, cost, unnest(gradient) AS gradient, unnest(w) AS weight,
       unnest(delta) AS delta
FROM (SELECT * FROM history WHERE step > 0 UNION ALL BY NAME SELECT * FROM measured WHERE step = 0)
"""

BLOCKS_SGD_WEIGHTS = f"{descent_cte(_BLOCKS_RUN)} SELECT {_WEIGHTS} FROM fitted"

BLOCKS_ADAGRAD_WEIGHTS = f"{descent_cte(_BLOCKS_RUN, uniform_run_settings('adagrad'))} SELECT {_WEIGHTS} FROM fitted"

STANDARD_ADAGRAD_WEIGHTS = f"{descent_cte(_EXAMPLES_RUN, uniform_run_settings('adagrad_standard_summed'))} SELECT {_WEIGHTS} FROM fitted"

HUBER_WEIGHTS = f"{descent_cte(_EXAMPLES_RUN, uniform_run_settings('constant', 0.5), loss=_HUBER, start=1)} SELECT {_WEIGHTS} FROM fitted"

BLOCKS_SGD_HISTORY = descent_cte(_BLOCKS_RUN) + _HISTORY

SGD_HISTORY = descent_cte(_EXAMPLES_RUN) + _HISTORY

_WIDE = f"SELECT *, {WITH_INTERCEPT} AS x FROM wide_examples WHERE isfinite(target) AND {is_vector('features', 256)}"

WIDE_WEIGHTS = (
    f"{descent_cte(_as_single_run(_WIDE), width=257)} SELECT {_WEIGHTS} FROM fitted"
)

_CLASSES = (
    f"SELECT 0 AS run, x, (target > 0)::DOUBLE AS target FROM ({TRAINING_EXAMPLES})"
)

LOGISTIC_WEIGHTS = f"""
{descent_cte(_CLASSES, loss=_LOGISTIC)}
SELECT {_WEIGHTS}, (
    SELECT count(*) FROM training JOIN fitted USING (run) WHERE (list_dot_product(x, w) > 0) = (target = 1)
) AS n_correct
FROM fitted
"""

CONVERGED_WEIGHTS = f"""
{descent_cte(_EXAMPLES_RUN, uniform_run_settings(n_steps=199))}
SELECT {_WEIGHTS}, step AS n_steps, converged
FROM (
    SELECT *, step > 0 AND length <= 0.01 * first(length) OVER (ORDER BY step) AS converged
    FROM (SELECT *, sqrt(list_dot_product(gradient, gradient)) AS length FROM measured)
    QUALIFY converged OR step = 199
    ORDER BY step
    LIMIT 1
)
"""

_BY_SOURCE = f"SELECT source_id AS run, x, target FROM ({TRAINING_EXAMPLES}) WHERE source_id IS NOT NULL"

WEIGHTS_BY_SOURCE = (
    f"{descent_cte(_BY_SOURCE)} SELECT run AS source_id, {_WEIGHTS} FROM fitted"
)

_AS_POINTS = f"SELECT 0 AS run, example_id AS point_id, features, x, target FROM ({TRAINING_EXAMPLES})"
_FIRST_FOUR_POINTS = """
SELECT run, row_number() OVER (ORDER BY point_id) - 1 AS cluster_id, features AS center
FROM members QUALIFY cluster_id < 4
"""
_BY_CLUSTER = f"{lloyd_cte(_AS_POINTS, _FIRST_FOUR_POINTS, width=8)} SELECT cluster_id AS run, x, target FROM won_5"

WEIGHTS_BY_CLUSTER = (
    f"{descent_cte(_BY_CLUSTER)} SELECT run AS cluster_id, {_WEIGHTS} FROM fitted"
)

FITTED_PREDICTIONS = f"""
{descent_cte(_EXAMPLES_RUN)},
predicted AS (
    SELECT example_id, list_dot_product({WITH_INTERCEPT}, (SELECT w FROM fitted)) AS prediction
    FROM examples WHERE {is_vector("features", 8)}
)
SELECT example_id, prediction, CASE WHEN isfinite(target) THEN prediction - target END AS residual
FROM examples LEFT JOIN predicted USING (example_id)
"""

_PAIRS_FOR_EACH_RULE = f"""
SELECT unnest(['sgd', 'adagrad', 'adagrad_standard']) AS run, [1, feature] AS x, target
FROM ({PAIRED_SERIES})
WHERE isfinite(feature) AND isfinite(target)
"""
_COMPARED_RULES = """
SELECT rule AS run, rule, rate::DOUBLE AS rate, 0.9::DOUBLE AS momentum, 199 AS n_steps
FROM (VALUES ('sgd', 1), ('adagrad', 10), ('adagrad_standard', 0.1)) AS rules(rule, rate)
"""

OPTIMIZER_CURVES = f"""
{descent_cte(_PAIRS_FOR_EACH_RULE, _COMPARED_RULES, width=2)}
SELECT run AS optimizer, step, cost, w[1] AS intercept, w[2] AS slope FROM history WHERE step >= 2
"""
