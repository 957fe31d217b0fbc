"""Run fitloom's jobs from the command line or with spark-submit. Tables are read as Parquet."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitloom.errors import DivergedError, InvalidInputError
from fitloom.jobs.clustering import (
    cluster_and_export,
    cluster_table,
    cluster_tree_job,
    kmeans_file_job,
)
from fitloom.jobs.outputs import publish_table, read_output
from fitloom.jobs.projection import principal_components_job
from fitloom.jobs.training import (
    DEFAULT_RATES,
    FIRST_SEARCHED_RATE,
    SEARCH_SCHEDULE,
    Schedule,
    block_training_job,
    line_search_job,
    noisy_line_job,
    pooled_training_job,
    scaled_training_job,
    sparse_model_job,
    training_job,
)
from fitloom.jobs.validation import validate_examples
from fitloom.operators.block_losses import huber_block_loss, ranking_loss
from fitloom.operators.blocks import unpack_blocks
from fitloom.operators.centers import AnyCenters, load_centers
from fitloom.operators.custom_order import natural_order, sort_with_comparator
from fitloom.operators.descent import RULES, UpdateRule, gaussian_start, zero_start
from fitloom.operators.line_search import Backtracking
from fitloom.operators.losses import logistic_loss
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.operators.validation import infer_width, filter_valid_vectors
from fitloom.plans import (
    clustering,
    datasets,
    evaluation,
    preparation,
    regression,
    samples,
)
from fitloom.plans.tables import SCHEMAS
from fitloom.sources.point_files import stream_point_files
from fitloom.streaming.clustering import (
    label_point_files,
    monitor_drift,
    update_centers_daily,
)
from fitloom.streaming.regression import maintain_least_squares_fit, train_daily
from fitloom.streaming.sampling import maintain_sample
from fitloom.streaming.scoring import monitor_daily_cost, score_feed

_QUERY_REGISTRY = {
    name: function
    for module in (datasets, preparation, samples, regression, evaluation, clustering)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_LOSSES = {
    "squared": lambda: None,
    "huber": huber_block_loss,
    "logistic": logistic_loss,
    "ranking": ranking_loss,
}
_INITIALIZERS = {"gaussian": gaussian_start, "zero": zero_start}

_ARGUMENTS = {
    "input": {"help": "the table or folder to read"},
    "output": {"help": "the folder for the job's tables"},
    "name": {
        "choices": sorted(_QUERY_REGISTRY),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "size": {"type": int, "help": "how many rows to make"},
    "centers": {"help": "a table of cluster_id and center"},
    "models": {"help": "a table of model_id and weights, the intercept first"},
    "examples": {"help": "the stored examples that the feed corrects"},
    "column": {"help": "the column to sort or to group by"},
    "order": {
        "nargs": "+",
        "help": "the columns that together identify a row and give the input order",
    },
    "--width": {
        "type": int,
        "help": "features in a usable row; if not given, the most frequent number",
    },
    "--features": {
        "type": int,
        "required": True,
        "help": "features in a usable message",
    },
    "--key": {"help": "the column that identifies a row; if not given, the first"},
    "--rule": {"choices": list(RULES), "default": "sgd", "help": "the update rule"},
    "--optimizer": {
        "default": "sgd",
        "help": f"{', '.join(DEFAULT_RATES)}, or module:function(rate, momentum)",
    },
    "--loss": {
        "default": "squared",
        "help": f"{', '.join(_LOSSES)}, or module:function() that returns a loss",
    },
    "--initializer": {
        "default": "gaussian",
        "help": f"{', '.join(_INITIALIZERS)}, or module:function(width, seed)",
    },
    "--min-rows": {
        "type": int,
        "default": 1,
        "help": "the least number of usable examples in a block",
    },
    "--no-intercept": {
        "action": "store_true",
        "help": "put no constant in front of the features",
    },
    "--search": {
        "default": "backtracking",
        "help": "backtracking, or module:function(situation)",
    },
    "--first-rate": {
        "type": float,
        "default": FIRST_SEARCHED_RATE,
        "help": "the largest rate to try",
    },
    "--penalty": {
        "type": float,
        "default": 10.0,
        "help": "what a group's squared adjustments cost",
    },
    "--share": {
        "type": float,
        "default": 0.9,
        "help": "the share of the variance to keep",
    },
    "--compare": {
        "default": "natural",
        "help": "natural, or module:function(left, right) that returns a sign",
    },
    "--levels": {
        "type": int,
        "default": 6,
        "help": "how many penalties to try, each half the one before",
    },
    "--depth": {"type": int, "default": 4, "help": "how many times to split"},
    "--rate": {
        "type": float,
        "help": f"the rate on the mean gradient; if not given, by optimizer: {DEFAULT_RATES}",
    },
    "--sgd-rate": {
        "type": float,
        "default": DEFAULT_RATES["sgd"],
        "help": "the rate of SGD",
    },
    "--adagrad-rate": {
        "type": float,
        "default": DEFAULT_RATES["adagrad"],
        "help": "the rate of Adagrad",
    },
    "--momentum": {
        "type": float,
        "default": Schedule.momentum,
        "help": "the share of a change that is added again",
    },
    "--steps": {
        "type": int,
        "default": Schedule.steps,
        "help": "how many weight updates to make",
    },
    "--block-size": {
        "type": int,
        "default": Schedule.block_size,
        "help": "the least number of rows in a block",
    },
    "--batch-fraction": {
        "type": float,
        "default": Schedule.batch_fraction,
        "help": "the share that a step draws",
    },
    "--train-seed": {
        "type": int,
        "default": Schedule.seed,
        "help": "the seed of the first weights and the batches",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of the rows that are drawn or made",
    },
    "--intercept": {"type": float, "default": 3.0, "help": "the intercept of the line"},
    "--slope": {"type": float, "default": 10.0, "help": "the slope of the line"},
    "--clusters": {"type": int, "default": 2, "help": "how many clusters to start"},
    "--rounds": {"type": int, "default": 5, "help": "how many k-means rounds to run"},
    "--rows": {"type": int, "default": 100, "help": "the size of the sample"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of only setting it aside",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; if not given, catch up and stop"
    },
}
_SCHEDULE_ARGS = "--steps --block-size --batch-fraction --momentum --train-seed"
_TRAINING_ARGS = f"input output --width --key --loss --initializer {_SCHEDULE_ARGS}"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"fitloom {args.command}").getOrCreate()
    try:
        result = args.run(spark, args)
    except (InvalidInputError, DivergedError) as error:
        raise SystemExit(f"fitloom {args.command}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    commands: dict[str, tuple[Callable, str]] = {
        "validate": (_validate, "input output --width --strict"),
        "sort": (_sort, "input output column order --compare"),
        "train": (_train, f"{_TRAINING_ARGS} --optimizer --rate"),
        "train-blocks": (
            _train_blocks,
            f"{_TRAINING_ARGS} --optimizer --rate --min-rows --no-intercept",
        ),
        "train-search": (_train_search, f"{_TRAINING_ARGS} --search --first-rate"),
        "train-pooled": (_train_pooled, "input output column --width --penalty"),
        "train-scaled": (
            _train_scaled,
            "input output --width --rule --rate --momentum --steps",
        ),
        "train-sparse": (_train_sparse, "input output --width --key --levels"),
        "noisy-line": (
            _noisy_line,
            f"size output --intercept --slope --seed --sgd-rate --adagrad-rate {_SCHEDULE_ARGS}",
        ),
        "shorten": (_shorten, "input output --width --share"),
        "kmeans": (_kmeans, "input output --width --key --clusters --rounds --seed"),
        "kmeans-files": (
            _kmeans_files,
            "input output --clusters --rounds --seed --strict",
        ),
        "cluster-tree": (_cluster_tree, "input output --width --key --depth --rounds"),
        "export-clusters": (_export_clusters, "input centers output --rounds"),
        "query": (_query, "name input output"),
        "stream-label-files": (_label_files, "input centers output --every"),
        "stream-drift": (_drift, "input centers output --every"),
        "stream-kmeans": (_daily_centers, "input centers output --every --strict"),
        "stream-score": (_score, "input models output --every"),
        "stream-cost": (_daily_cost, "input models output --every"),
        "stream-learn": (
            _learn,
            "input output --features --rule --rate --momentum --every",
        ),
        "stream-best-fit": (_best_fit, "input examples output --width --every"),
        "stream-sample": (_sample, "input output --rows --seed --every"),
    }
    parser = ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.choices["train-search"].set_defaults(**asdict(SEARCH_SCHEDULE))
    return parser


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split examples into valid and quarantined rows."""
    examples = spark.read.parquet(args.input)
    return validate_examples(
        examples, args.width or infer_width(examples), args.output, args.strict
    )


def _sort(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stable-sort a table by one column using a comparator."""
    comparator = _resolve_choice(args.compare, {"natural": natural_order})
    publish_table(
        sort_with_comparator(
            spark.read.parquet(args.input), args.column, comparator, *args.order
        ),
        args.output,
        "sorted",
    )
    return read_output(spark, args.output, "sorted").orderBy("sort_pos")


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a linear model on a table of examples using mini-batches."""
    examples = spark.read.parquet(args.input)
    width = args.width or infer_width(examples)
    key = args.key or examples.columns[0]
    optimizer = _resolve_optimizer(args)
    job_kwargs = _resolve_loss_and_initializer(args)
    history = training_job(
        examples,
        width,
        args.output,
        optimizer,
        args.rate,
        _build_schedule(args),
        key,
        **job_kwargs,
    )
    return history.select("step", "batch_rows", "cost").orderBy("step", ascending=False)


def _train_blocks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a linear model on mini-batches of pre-built input blocks."""
    blocks = spark.read.parquet(args.input)
    width = args.width or infer_width(unpack_blocks(blocks))
    key = args.key or blocks.columns[0]
    job_kwargs = {
        **_resolve_loss_and_initializer(args),
        "intercept": not args.no_intercept,
        "min_rows": args.min_rows,
    }
    history = block_training_job(
        blocks,
        width,
        args.output,
        _resolve_optimizer(args),
        args.rate,
        _build_schedule(args),
        key,
        **job_kwargs,
    )
    return history.select("step", "batch_blocks", "batch_rows", "cost").orderBy(
        "step", ascending=False
    )


def _train_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a linear model using line search to choose the learning rate."""
    examples = spark.read.parquet(args.input)
    rule = _resolve_choice(args.search, {"backtracking": Backtracking()})
    width = args.width or infer_width(examples)
    key = args.key or examples.columns[0]
    history = line_search_job(
        examples,
        width,
        args.output,
        rule,
        args.first_rate,
        _build_schedule(args),
        key,
        **_resolve_loss_and_initializer(args),
    )
    return history.select("step", "rate", "cost").orderBy("step", ascending=False)


def _train_pooled(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit shared weights and per-group adjustments, using partial pooling to stabilize small groups."""
    examples = spark.read.parquet(args.input)
    width = args.width or infer_width(examples)
    return pooled_training_job(
        examples, width, args.column, args.penalty, args.output
    ).groups


def _train_scaled(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on standardized features and save the model on the original feature scale."""
    examples = spark.read.parquet(args.input)
    return scaled_training_job(
        examples,
        args.width or infer_width(examples),
        _rule(args),
        args.steps,
        args.output,
    )


def _train_sparse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select features with a sparse model, tuning the regularization penalty on held-out examples."""
    examples = spark.read.parquet(args.input)
    width = args.width or infer_width(examples)
    key = args.key or examples.columns[0]
    return sparse_model_job(examples, width, key, args.output, args.levels).drop(
        "weights"
    )


def _noisy_line(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate noisy linear data and fit it with both SGD and Adagrad."""
    curves = noisy_line_job(
        spark,
        args.size,
        args.output,
        intercept=args.intercept,
        slope=args.slope,
        data_seed=args.seed,
        sgd_rate=args.sgd_rate,
        adagrad_rate=args.adagrad_rate,
        schedule=_build_schedule(args),
    )
    return curves.orderBy("step", ascending=False)


def _shorten(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reduce the dimensionality of points with PCA and save the projection."""
    points = spark.read.parquet(args.input)
    return principal_components_job(
        points, args.width or infer_width(points), args.output, args.share
    )


def _kmeans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run k-means with random initialization on a table of points."""
    points = spark.read.parquet(args.input)
    width = args.width or infer_width(points)
    key = args.key or points.columns[0]
    return cluster_table(
        points, key, width, args.output, args.clusters, args.rounds, args.seed
    )


def _kmeans_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run k-means with random initialization on a CSV file or a directory of CSV files."""
    return kmeans_file_job(
        spark,
        args.input,
        args.output,
        args.clusters,
        args.rounds,
        args.seed,
        args.strict,
    )


def _cluster_tree(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run bisecting k-means on a table of points and write each point with its leaf id."""
    points = spark.read.parquet(args.input)
    width = args.width or infer_width(points)
    key = args.key or points.columns[0]
    return cluster_tree_job(points, key, width, args.output, args.depth, args.rounds)


def _export_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refine the given centers and write the points partitioned by cluster."""
    initial_centers = _load_centers(spark, args)
    points = filter_valid_vectors(spark.read.parquet(args.input), initial_centers.width)
    return cluster_and_export(points, initial_centers, args.rounds, args.output)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of tables and publish the result under the query name."""
    publish_table(_QUERY_REGISTRY[args.name](spark, args.input), args.output, args.name)
    return read_output(spark, args.output, args.name)


def _label_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Assign points to clusters as CSV files arrive in a directory."""
    return label_point_files(
        stream_point_files(spark, args.input),
        _load_centers(spark, args),
        args.output,
        args.every,
    )


def _drift(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each cluster's daily size and distances on a stream of points."""
    return monitor_drift(
        _read_stream(spark, args, "points"),
        _load_centers(spark, args),
        args.output,
        args.every,
    )


def _daily_centers(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update centers once for each day of a stream of points."""
    points = _read_stream(spark, args, "points")
    initial_centers = _load_centers(spark, args)
    return update_centers_daily(
        points, initial_centers, args.output, args.every, args.strict
    )


def _score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score each message in a feed once."""
    return score_feed(
        _read_stream(spark, args, "example_feed"),
        *_models(spark, args),
        args.output,
        args.every,
    )


def _daily_cost(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each model's daily cost and bias on a feed."""
    return monitor_daily_cost(
        _read_stream(spark, args, "example_feed"),
        *_models(spark, args),
        args.output,
        args.every,
    )


def _learn(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Train a model on a feed with one mini-batch per day."""
    return train_daily(
        _read_stream(spark, args, "example_feed"),
        args.features,
        _rule(args),
        args.output,
        args.every,
    )


def _best_fit(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the least-squares fit as corrections to stored examples arrive on a feed."""
    examples = spark.read.parquet(args.examples)
    feed = _read_stream(spark, args, "example_feed")
    return maintain_least_squares_fit(
        examples, feed, args.width or infer_width(examples), args.output, args.every
    )


def _sample(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain an exact-size uniform sample of the messages in a feed."""
    feed = _read_stream(spark, args, "example_feed")
    return maintain_sample(
        feed, "message_id", args.rows, args.output, args.seed, args.every
    )


def _resolve_choice(name: str, choices: Mapping[str, object]) -> object:
    """Look up a built-in choice, or import the object referenced by ``module:name``."""
    if name not in choices and ":" not in name:
        raise SystemExit(
            f"fitloom: {name!r} is neither module:function nor one of {', '.join(choices)}"
        )
    return choices[name] if name in choices else pkgutil.resolve_name(name)


def _resolve_optimizer(args: Namespace) -> object:
    return _resolve_choice(args.optimizer, {name: name for name in DEFAULT_RATES})


def _resolve_loss_and_initializer(args: Namespace) -> dict[str, object]:
    return {
        "loss": _resolve_choice(args.loss, _LOSSES)(),
        "initializer": _resolve_choice(args.initializer, _INITIALIZERS),
    }


def _rule(args: Namespace) -> UpdateRule:
    return RULES[args.rule](
        DEFAULT_RATES[args.rule] if args.rate is None else args.rate, args.momentum
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.steps, args.block_size, args.batch_fraction, args.momentum, args.train_seed
    )


def _read_stream(spark: SparkSession, args: Namespace, schema_name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[schema_name]).parquet(args.input)


def _load_centers(spark: SparkSession, args: Namespace) -> AnyCenters:
    centers_df = spark.read.parquet(args.centers)
    width = infer_width(centers_df, "center")
    return load_centers(filter_valid_vectors(centers_df, width, "center"), width)


def _models(spark: SparkSession, args: Namespace) -> tuple[DataFrame, int]:
    """Return the valid models and their feature count, excluding the intercept."""
    models_df = spark.read.parquet(args.models).select("model_id", "weights")
    width = infer_width(models_df, "weights")
    return filter_valid_vectors(models_df, width, "weights"), width - 1
