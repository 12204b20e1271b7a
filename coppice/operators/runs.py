"""Queries over stored training runs: rankings, names, reports and comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from coppice.errors import StoreError
from coppice.functions.entries import get_metric, param, get_param
from coppice.functions.numbers import format_fixed_point, fraction_sort_key
from coppice.functions.text import pad_left, pad_right
from coppice.operators.curves import binary_report, has_both_classes
from coppice.operators.ordering import with_row_numbers
from coppice.operators.relational import (
    top_n_per_group,
    join_lookup,
    with_computed_once,
)

ACCURACY = "accuracy"
FOREST_PARAMS = ("n_estimators", "max_depth", "min_samples_split", "class_weight")


def find_experiment(experiments: DataFrame, name: str) -> int:
    """Look up an experiment id by exact name; raise `StoreError` if there is no match."""
    experiment = experiments.filter(col("name") == name).select("experiment_id").first()
    if experiment is None:
        raise StoreError(f"there is no experiment named {name!r}")
    return experiment.experiment_id


def runs_with_metric(runs: DataFrame, metric: str = ACCURACY) -> DataFrame:
    """Add the metric's latest value as a column and keep only runs where it is finite."""
    return runs.withColumn(metric, get_metric(metric)).filter(col(metric).isNotNull())


def ranking_order(metric: str = ACCURACY, newest_first: bool = False) -> list[Column]:
    """Return the run sort order: highest metric, then earliest (or latest) start, then lowest id."""
    start_order = desc("start_time") if newest_first else asc("start_time")
    return [desc(metric), start_order, asc("run_id")]


def top_runs(
    runs: DataFrame, group_keys: Sequence[str], n: int, metric: str = ACCURACY
) -> DataFrame:
    """Return the top `n` runs of each group by a metric, with their rank in `place`."""
    return top_n_per_group(
        runs_with_metric(runs, metric), group_keys, ranking_order(metric), n
    )


def rank_runs(runs: DataFrame, metric: str = ACCURACY) -> DataFrame:
    """Rank the runs that have the metric within each experiment, adding `place` and `n_runs`."""
    metrics_df = runs_with_metric(runs, metric).select(
        "run_id", "experiment_id", "run_name", "start_time", metric
    )
    ranked_df = with_row_numbers(
        metrics_df, ["experiment_id"], ranking_order(metric), "place"
    )
    return ranked_df.withColumnRenamed("place_total", "n_runs")


def leaderboard(runs: DataFrame, metric: str = ACCURACY) -> DataFrame:
    """Extend `rank_runs` with a second rank, `place_newest_first`, where later runs win ties."""
    order = ranking_order(metric, newest_first=True)
    ranked_df = with_row_numbers(
        rank_runs(runs, metric), ["experiment_id"], order, "place_newest_first"
    )
    return ranked_df.select(
        "run_id",
        "experiment_id",
        "run_name",
        metric,
        "n_runs",
        "place",
        "place_newest_first",
    )


def best_and_runner_up(runs: DataFrame, metric: str = ACCURACY) -> DataFrame:
    """Return each experiment's best run, the number of runs tied for best, and the runner-up."""

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    top_two_df = (
        top_runs(runs, ["experiment_id"], 2, metric)
        .groupBy("experiment_id")
        .agg(
            *[
                get_value_at_rank(1, column).alias(column)
                for column in ("run_id", "run_name", metric)
            ],
            *[
                get_value_at_rank(2, column).alias(f"runner_up_{column}")
                for column in ("run_id", metric)
            ],
        )
    )
    tie_counts_df = (
        runs_with_metric(runs, metric)
        .groupBy("experiment_id", metric)
        .count()
        .groupBy("experiment_id")
        .agg(max_by("count", metric).alias("n_tied"))
    )
    runner_up_cols = ("runner_up_run_id", f"runner_up_{metric}")
    return top_two_df.join(tie_counts_df, "experiment_id").select(
        "experiment_id", "run_id", "run_name", metric, "n_tied", *runner_up_cols
    )


def derive_run_names(runs: DataFrame) -> DataFrame:
    """Name each run `n<trees>_d<depth>` and count the hyperparameter combinations per name.

    The name omits two hyperparameters, so within an experiment it can refer to `n_settings`
    different forest configurations.
    """
    derived_name = concat(
        lit("n"), param("n_estimators"), lit("_d"), get_param("max_depth")
    )
    join_keys = ["experiment_id", "derived_name"]
    named_df = runs.withColumn("derived_name", derived_name)
    n_settings = count_distinct(
        get_param("min_samples_split"), get_param("class_weight")
    )
    counts_df = named_df.groupBy(*join_keys).agg(n_settings.alias("n_settings"))
    return join_lookup(named_df, counts_df, join_keys).select(
        "run_id", "derived_name", "n_settings"
    )


def format_report_lines(runs: DataFrame) -> DataFrame:
    """Format an aligned report `line` and an accuracy percentage for each run with an accuracy."""
    empty_string = lit("")
    line = concat(
        lit("  "),
        pad_right(coalesce("run_name", empty_string), 30),
        lit(" "),
        pad_left(col("test_text"), 9),
        lit(" "),
        pad_left(col("train_text"), 10),
        lit("  "),
        coalesce("model_path", empty_string),
    )
    train_acc = col("train_acc")
    formatted_cols = {
        "test_text": format_fixed_point(col(ACCURACY), 4),
        "train_text": when(train_acc.isNull(), "-").otherwise(
            format_fixed_point(train_acc, 4)
        ),
        "accuracy_pct": concat(format_fixed_point(col(ACCURACY) * 100, 1), lit("%")),
    }
    metrics_df = runs_with_metric(runs).withColumn("train_acc", get_metric("train_acc"))
    for name, expr in formatted_cols.items():
        metrics_df = with_computed_once(metrics_df, name, expr)
    return metrics_df.select("run_id", line.alias("line"), "accuracy_pct")


def overfitting_by_params(runs: DataFrame) -> DataFrame:
    """Compute mean test and training accuracy and the largest gap per hyperparameter combination."""
    metrics_df = runs_with_metric(runs_with_metric(runs), "train_acc")
    param_cols = [get_param(name).alias(name) for name in FOREST_PARAMS]
    return (
        metrics_df.select(*param_cols, "experiment_id", ACCURACY, "train_acc")
        .groupBy(*FOREST_PARAMS)
        .agg(
            count("*").alias("n_runs"),
            count_distinct("experiment_id").alias("n_experiments"),
            avg(ACCURACY).alias("mean_accuracy"),
            avg("train_acc").alias("mean_train_acc"),
            F.max(col("train_acc") - col(ACCURACY)).alias("max_gap"),
        )
    )


def best_runs_by_metric(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each experiment's best run by accuracy, F1, recall and ROC-AUC on logged predictions.

    Metrics are compared as exact fractions, so ties go to the earlier run at any dataset size.
    """
    tp, n_positive = col("tp"), col("n_positive")
    fractions = {
        "accuracy": (col("n_correct"), col("n_rows")),
        "f1": (2 * tp, tp + col("fp") + n_positive),
        "recall": (tp, n_positive),
        "roc_auc": (col("half_points"), col("half_points_possible")),
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(metric).alias("metric_value"),
            fraction_sort_key(denominator - numerator, denominator).alias("shortfall"),
        )
        for metric, (numerator, denominator) in fractions.items()
    ]
    ranking_key = struct("shortfall", "start_time", "run_id", "metric_value")
    return (
        binary_report(predictions, ["run_id"])
        .filter(has_both_classes())
        .join(runs.select("run_id", "experiment_id", "start_time"), "run_id")
        .select("experiment_id", "start_time", "run_id", inline(array(*metric_structs)))
        .groupBy("experiment_id", "metric")
        .agg(F.min(ranking_key).alias("winner"), count("*").alias("n_runs"))
        .select(
            "experiment_id", "metric", "winner.run_id", "winner.metric_value", "n_runs"
        )
    )
