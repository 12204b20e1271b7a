"""Classification metrics: accuracy, confusion matrix and classification report.

Each metric takes predictions with `actual` and `predicted` columns and is computed per group of
`group_cols`, or globally if none are given. Rows with a null `actual` are ignored. All metrics start
with a count aggregation, so even the largest group shuffles only a few rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from coppice.functions.numbers import ratio_or_zero
from coppice.operators.cleaning import has_label
from coppice.operators.relational import join_lookup
from coppice.tasks import Task

_METRICS = ("precision", "recall", "f1")


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy`, which is null if there are no labelled rows."""
    n_rows = count("*")
    n_correct = count_if(_is_correct())
    return (
        _filter_labelled(predictions)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_rows).alias("accuracy"),
        )
    )


def train_test_accuracy(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count and accuracy per `is_test` split, and the `gap` that shows overfitting."""
    is_test = col("is_test")
    is_correct = _is_correct()
    test_accuracy = try_divide(count_if(is_test & is_correct), count_if(is_test))
    train_accuracy = try_divide(count_if(~is_test & is_correct), count_if(~is_test))
    return (
        _filter_labelled(predictions)
        .groupBy(*group_cols)
        .agg(
            count_if(is_test).alias("n_test"),
            count_if(~is_test).alias("n_train"),
            test_accuracy.alias("accuracy"),
            train_accuracy.alias("train_acc"),
            (train_accuracy - test_accuracy).alias("gap"),
        )
    )


def daily_accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts and accuracy by `scored_at` date. `n_predictions` includes unlabelled rows."""
    n_labelled = count("actual")
    n_correct = count_if(_is_correct())
    return predictions.groupBy(
        *group_cols, col("scored_at").cast("date").alias("scored_on")
    ).agg(
        count("*").alias("n_predictions"),
        n_labelled.alias("n_labelled"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_labelled).alias("accuracy"),
    )


def join_late_labels(
    predictions: DataFrame, source_df: DataFrame, task: Task
) -> DataFrame:
    """Join late-arriving labels to unlabelled predictions, adding `label` and `outcome`."""
    labels = source_df.select(
        task.key,
        when(has_label(task), col(task.label)).alias("label"),
        lit(True).alias("is_known"),
    )
    outcome = (
        when(col("is_known").isNull(), "unknown_transaction")
        .when(col("label").isNull(), "pending")
        .when(col("label") == col("predicted"), "correct")
        .otherwise("wrong")
    )
    unlabelled_df = predictions.filter(
        col("actual").isNull() & col(task.key).isNotNull()
    )
    joined_df = join_lookup(unlabelled_df, labels.distinct(), [task.key])
    return joined_df.withColumn("outcome", outcome).drop("is_known")


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` for each (actual, predicted) class pair per group, including zero counts.

    Zero-filling collects only a group's aggregated cells, never its individual predictions.
    """
    cell = struct("actual", "predicted", "n_rows")
    classes = col("classes")

    def build_zero_cells(actual: Column) -> Column:
        zero = lit(0).cast("bigint").alias("n_rows")
        return transform(
            classes,
            lambda predicted: struct(
                actual.alias("actual"), predicted.alias("predicted"), zero
            ),
        )

    return (
        _cells(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(collect_list(cell).alias("cells"))
        .withColumn("classes", array_union("cells.actual", "cells.predicted"))
        .select(
            *group_cols,
            inline(concat("cells", flatten(transform(classes, build_zero_cells)))),
        )
        .groupBy(*group_cols, "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, `precision`, `recall` and `f1` for each actual or predicted class.

    A zero denominator gives 0, so a class that is never predicted has precision 0.
    """
    class_index = explode(array_distinct(array("actual", "predicted")))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    counts = (
        _cells(predictions, group_cols)
        .withColumn("class_index", class_index)
        .groupBy(*group_cols, "class_index")
        .agg(
            count_rows_where(col("actual") == col("class_index")).alias("support"),
            count_rows_where(col("predicted") == col("class_index")).alias(
                "n_predicted"
            ),
            count_rows_where(_is_correct()).alias("n_correct"),
        )
    )
    return counts.withColumns(
        _precision_recall_f1(col("n_correct"), col("n_predicted"), col("support"))
    )


def report_averages(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute a classification report's `macro avg` and support-weighted `weighted avg` rows."""
    support = F.sum("support")
    macro = [avg(metric).alias(metric) for metric in _METRICS]
    weighted = [
        (F.sum(col(metric) * col("support")) / support).alias(metric)
        for metric in _METRICS
    ]
    averages = array(
        struct(lit("macro avg").alias("average"), *macro),
        struct(lit("weighted avg").alias("average"), *weighted),
    )
    totals = report.groupBy(*group_cols).agg(
        averages.alias("averages"), support.alias("support")
    )
    return totals.select(*group_cols, inline("averages"), "support")


def with_summary_rows(report: DataFrame, label_col: str) -> DataFrame:
    """Append three summary rows, identified by `label_col`, to a single classification report.

    The rows are `accuracy` (micro-averaged precision, recall and F1), `macro avg` and
    `weighted avg`.
    """
    totals = report.agg(
        *[F.sum(c).alias(c) for c in ("support", "n_predicted", "n_correct")]
    )
    metrics = _precision_recall_f1(col("n_correct"), col("n_predicted"), col("support"))
    overall = totals.withColumns({label_col: lit("accuracy"), **metrics})
    averages = report_averages(report).withColumnRenamed("average", label_col)
    summary = overall.unionByName(averages, allowMissingColumns=True)
    return report.unionByName(summary, allowMissingColumns=True)


def confusion_counts() -> list[Column]:
    """Return `tp`, `fp`, `fn` and `tn` aggregates, with class 1 as positive and 0 as negative."""
    is_positive = col("actual") == 1
    is_negative = col("actual") == 0
    predicted_positive = col("predicted") == 1
    return [
        count_if(is_positive & predicted_positive).alias("tp"),
        count_if(is_negative & predicted_positive).alias("fp"),
        count_if(is_positive & ~predicted_positive).alias("fn"),
        count_if(is_negative & ~predicted_positive).alias("tn"),
    ]


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add `precision`, `recall` and `f1` to rows with `tp`, `fp` and `fn`."""
    tp = col("tp")
    return counts.withColumns(_precision_recall_f1(tp, tp + col("fp"), tp + col("fn")))


def detection_report(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positive predictions over all rows and compute binary metrics over labelled rows."""
    counts = predictions.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if(col("predicted") == 1).alias("n_flagged"),
        *confusion_counts(),
    )
    return with_precision_recall_f1(counts)


def _precision_recall_f1(
    n_correct: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
    }


def _cells(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    grouped = _filter_labelled(predictions).groupBy(*group_cols, "actual", "predicted")
    return grouped.agg(count("*").alias("n_rows"))


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("actual").isNotNull())


def _is_correct() -> Column:
    return col("actual") == col("predicted")
