import shutil

import pytest

from fitloom.cli import main
from fitloom.jobs.outputs import read_output
from fitloom.plans.tables import SCHEMAS
from fitloom.streaming.clustering import read_daily_centers, read_labeled_lines
from fitloom.streaming.regression import read_daily_history
from fitloom.streaming.scoring import read_predictions
from tests.support import column


@pytest.fixture
def run(spark, odd_tables, tmp_path, output):
    """Return a CLI runner that expands each ``{name}`` to the path of a table or its landing directory."""
    paths = {"tables": odd_tables, "output": output, "files": tmp_path / "files"}
    for name in SCHEMAS:
        paths[name] = tmp_path / name
        paths[name].mkdir()
        shutil.copy(f"{odd_tables}/{name}.parquet", paths[name])
    paths["files"].mkdir()
    (paths["files"] / "1.csv").write_text(
        "\n".join(",".join([str(value)] * 16) for value in (1, 2, 9))
    )
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("validate {examples} {output}", "quarantine", 14),
        (
            "train {examples} {output} --optimizer adagrad --rate 1 --steps 4 --block-size 2 --momentum 0",
            "history",
            5,
        ),
        (
            "train {examples} {output} --optimizer adagrad_seeded --loss huber --steps 2",
            "history",
            3,
        ),
        (
            "train-blocks {example_blocks} {output} --loss ranking --no-intercept --min-rows 2 --steps 2",
            "history",
            3,
        ),
        ("train-search {examples} {output} --first-rate 4", "history", 51),
        ("train-pooled {examples} {output} source_id --penalty 2", "groups", 5),
        ("shorten {points} {output} --share 0.99", "points", 55),
        ("sort {point_lines} {output} line_text file_id line_no", "sorted", 77),
        ("train-scaled {examples} {output} --rate 0.1 --steps 9", "model", 1),
        ("train-sparse {examples} {output} --levels 4", "path", 4),
        ("cluster-tree {points} {output} --depth 1 --rounds 2", "tree", 3),
        ("kmeans {points} {output} --clusters 3 --rounds 2 --seed 1", "centers", 3),
        ("kmeans-files {files} {output} --clusters 3 --rounds 2 --strict", "trace", 9),
        ("export-clusters {points} {start_centers} {output} --rounds 1", "points", 55),
        ("query aggregate_rows {tables} {output}", "aggregate_rows", 8),
        ("stream-drift {points} {start_centers} {output}", "drift", 7),
        ("stream-cost {example_feed} {trial_weights} {output}", "daily_cost", 10),
        ("stream-best-fit {example_feed} {examples} {output}", "fit", 1),
        ("stream-sample {example_feed} {output} --rows 7", "sample", 7),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(spark, run, output, line, table, n_rows):
    run(line)
    assert read_output(spark, output, table).count() == n_rows


def test_daily_streaming_commands(spark, run, output):
    run("stream-kmeans {points} {start_centers} {output}/centers")
    run("stream-learn {example_feed} {output}/model --features 8")
    assert read_daily_centers(spark, f"{output}/centers").count() == 20
    assert read_daily_history(spark, f"{output}/model").count() == 6


def test_train_loads_loss_optimizer_and_initializer_by_import_path(spark, run, output):
    options = "--loss fitloom.operators.block_losses:ranking_loss --optimizer fitloom.operators.descent:StandardAdagrad"
    options += " --batch-fraction 1"
    run(
        "train {examples} {output} --steps 1 --rate 0.5 --initializer fitloom.operators.descent:zero_start "
        + options
    )
    model = read_output(spark, output, "model").first()
    assert model.n_examples == 6 and [
        abs(weight) for weight in model.weights[1:]
    ] == pytest.approx([0.5] * 8, abs=1e-5)
    with pytest.raises(SystemExit, match="neither"):
        run("train {examples} {output} --loss unknown")


def test_noisy_line_recovers_intercept_and_slope(spark, run, output):
    run(
        "noisy-line 2000 {output} --intercept -2 --slope 4 --steps 300 --batch-fraction 0.2 --seed 5 --train-seed 6"
    )
    coefficients = read_output(spark, output, "coefficients")
    assert column(coefficients, "intercept") == pytest.approx([-1.995] * 2, abs=0.01)
    assert column(coefficients, "slope") == pytest.approx([4] * 2, abs=0.01)


def test_append_only_streaming_commands(spark, run, output):
    run("stream-label-files {files} {start_centers} {output}/files")
    run("stream-score {example_feed} {trial_weights} {output}/feed")
    assert (
        column(read_labeled_lines(spark, f"{output}/files"), "status")
        == ["labelled"] * 3
    )
    assert read_predictions(spark, f"{output}/feed").count() == 58


def test_invalid_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="fitloom validate: example .* is unusable"):
        run("validate {examples} {output} --strict")
