"""Binary classification metrics: ROC curves, precision-recall curves and threshold selection.

Each metric takes predictions with `actual` (1 is positive, 0 negative) and `score`, ignores rows
with any other label or without a finite score, and is computed per group of the `by` columns.

Exact metrics pre-aggregate row counts per distinct score before shuffling, then compute running
totals in chunks, so that even a very large group is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    rint,
    size,
    struct,
    try_divide,
    when,
)

from coppice.functions.numbers import (
    fraction_sort_key,
    is_finite,
    ratio_or_zero,
    multiply_as_decimal,
)
from coppice.operators.metrics import confusion_counts, with_precision_recall_f1
from coppice.operators.ordering import with_running_totals

DEFAULT_THRESHOLD = 0.5

# A power of two, so that binning a score is exact; the bin width is slightly under 0.001.
BINS_PER_UNIT = 1024

# Together these bound the error of an approximate rate by 1/2,000 + 1/(2 * 200) = 0.003.
_PERCENTILE_ACCURACY = 2000
_POSITIVE_QUANTILES = 200


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `roc_auc` (null if a class is missing).

    ROC-AUC is the fraction of positive-negative pairs ranked correctly by score, with ties
    counting half. The pairs are counted without being materialized.
    """
    counts_df = (
        _thresholds(_filter_valid_scores(predictions), by)
        .groupBy(*by)
        .agg(*_pair_counts())
    )
    return counts_df.select(
        *by, "n_positive", "n_negative", _roc_auc().alias("roc_auc")
    )


def binary_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for both `predicted` and `score` in a single pass over the predictions.

    The result contains `accuracy`, `precision`, `recall`, `f1`, `roc_auc` and the underlying counts.
    """
    n_correct = count_if(col("actual") == col("predicted")).alias("n_correct")
    outcomes = struct(*confusion_counts(), n_correct).alias("outcomes")
    sums = [
        F.sum(f"outcomes.{name}").alias(name)
        for name in ("tp", "fp", "fn", "tn", "n_correct")
    ]
    thresholds_df = _thresholds(_filter_valid_scores(predictions), by, outcomes)
    counts_df = thresholds_df.groupBy(*by).agg(*sums, *_pair_counts())
    return (
        with_precision_recall_f1(counts_df)
        .withColumn("n_rows", col("n_positive") + col("n_negative"))
        .withColumn("accuracy", ratio_or_zero(col("n_correct"), col("n_rows")))
        .withColumn("roc_auc", _roc_auc())
    )


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC points (the origin plus one per distinct score) for groups with both classes."""
    zero = lit(0).cast("bigint")
    current_point = struct("point", "threshold", "tp", "fp")
    origin = struct(
        zero.alias("point"),
        lit(None).cast("double").alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
    )
    points = when(col("point") == 1, array(origin, current_point)).otherwise(
        array(current_point)
    )
    return (
        _thresholds(_filter_valid_scores(predictions), by)
        .filter(has_both_classes())
        .select(*by, "n_positive", "n_negative", inline(points))
        .withColumn("tpr", col("tp") / col("n_positive"))
        .withColumn("fpr", col("fp") / col("n_negative"))
        .drop("n_positive", "n_negative")
    )


def pr_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the uninterpolated area under the precision-recall curve; null without positives."""
    precision = col("tp") / (col("tp") + col("fp"))
    n_positive = F.sum("positives")
    return (
        _thresholds(_filter_valid_scores(predictions), by)
        .groupBy(*by)
        .agg(
            (n_positive + F.sum("negatives")).alias("n_rows"),
            n_positive.alias("n_positive"),
            try_divide(F.sum(precision * col("positives")), n_positive).alias("pr_auc"),
        )
    )


def best_f1_threshold(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest threshold that maximizes F1, and the baseline F1 for `score > 0.5`."""
    tp = col("tp")
    fp = col("fp")
    n_positive = col("n_positive")
    f1_fraction = (2 * tp, tp + fp + n_positive)
    candidate = struct(
        fraction_sort_key(*f1_fraction).alias("order"),
        "threshold",
        "tp",
        "fp",
        (n_positive - tp).alias("fn"),
        ratio_or_zero(*f1_fraction).alias("f1"),
    )
    above_default = when(col("threshold") > DEFAULT_THRESHOLD, col("threshold"))
    return (
        _thresholds(_filter_valid_scores(predictions), by)
        .filter(n_positive > 0)
        .groupBy(*by)
        .agg(
            # A threshold that adds only false positives is never optimal.
            F.max(when(col("positives") > 0, candidate)).alias("best"),
            coalesce(
                min_by(ratio_or_zero(*f1_fraction), above_default), lit(0.0)
            ).alias("default_f1"),
        )
        .select(*by, "best.*", "default_f1")
        .drop("order")
    )


def recall_at_precision(
    predictions: DataFrame,
    by: Sequence[str] = (),
    min_precision_pcts: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Find the threshold that maximizes recall subject to each minimum precision.

    If no threshold meets the minimum, `threshold` and `precision` are null and `recall` is 0.
    """
    tp = col("tp")
    predicted_positives = col("tp") + col("fp")
    candidate = struct(
        "tp",
        "threshold",
        (tp / predicted_positives).alias("precision"),
        (tp / col("n_positive")).alias("recall"),
    )

    def select_best_candidate(min_precision_pct: int) -> Column:
        best = F.max(
            when(100 * tp >= min_precision_pct * predicted_positives, candidate)
        )
        return struct(
            lit(min_precision_pct).alias("min_precision_pct"), best.alias("best")
        )

    best_candidates = array(
        *map(select_best_candidate, dict.fromkeys(min_precision_pcts))
    )
    return (
        _thresholds(_filter_valid_scores(predictions), by)
        # A threshold that adds only false positives is never optimal.
        .filter(col("positives") > 0)
        .groupBy(*by)
        .agg(when(count("*") > 0, best_candidates).alias("choices"))
        .select(*by, inline("choices"))
        .withColumn("recall", coalesce("best.recall", lit(0.0)))
        .select(*by, "min_precision_pct", "best.threshold", "best.precision", "recall")
    )


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC-AUC from binned scores, with an error bound, for groups with both classes.

    Probabilities fall into about a thousand bins, so very little data is shuffled. Only pairs in
    the same bin have an unknown order; each counts as 0.5, with an error of at most 0.5.
    """
    score = col("score")
    # Doubles this large are spaced more than a bin width apart, and scaling them could overflow.
    skip_binning = F.abs(score) >= 2.0**53 / BINS_PER_UNIT
    binned_score = when(skip_binning, score).otherwise(
        rint(score * BINS_PER_UNIT) / BINS_PER_UNIT
    )
    tied_pairs = F.sum(multiply_as_decimal(col("positives"), col("negatives"))).cast(
        "double"
    )
    return (
        _thresholds(
            _filter_valid_scores(predictions).withColumn("score", binned_score), by
        )
        .groupBy(*by)
        .agg(*_pair_counts(), tied_pairs.alias("tied_pairs"))
        .filter(has_both_classes())
        .select(
            *by,
            "n_positive",
            "n_negative",
            _roc_auc().alias("auc_estimate"),
            (col("tied_pairs") / col("half_points_possible")).alias("max_error"),
        )
    )


def approximate_roc_curve(
    predictions: DataFrame, by: Sequence[str] = (), step_pct: int = 2
) -> DataFrame:
    """Estimate `tpr` at false positive rates of 0, `step_pct`, ... 100 percent, both within 0.005.

    A single aggregation builds a quantile sketch of each class's scores. Each negative-class
    quantile is the threshold for an FPR; `tpr` is the fraction of positive-class quantiles above it.
    """
    fpr_grid = sorted({*range(0, 100, step_pct), 100})

    def estimate_quantiles(label: int, probabilities: list[float]) -> Column:
        scores = when(col("actual") == label, col("score"))
        return percentile_approx(scores, probabilities, _PERCENTILE_ACCURACY)

    midpoints = [
        (index + 0.5) / _POSITIVE_QUANTILES for index in range(_POSITIVE_QUANTILES)
    ]
    quantiles_df = (
        _filter_valid_scores(predictions)
        .groupBy(*by)
        .agg(
            estimate_quantiles(
                0, [(100 - percent) / 100 for percent in fpr_grid]
            ).alias("thresholds"),
            estimate_quantiles(1, midpoints).alias("positives"),
        )
    )
    fpr_pct = get(lit(fpr_grid), col("index"))
    n_above = size(F.filter("positives", lambda score: score > col("threshold")))
    tpr = when(fpr_pct == 100, 1.0).otherwise(n_above / _POSITIVE_QUANTILES)
    return (
        quantiles_df.filter(col("positives").isNotNull())
        .select(*by, "positives", posexplode("thresholds").alias("index", "threshold"))
        .select(*by, fpr_pct.alias("fpr_pct"), tpr.alias("tpr"))
    )


def has_both_classes() -> Column:
    """Return whether a group contains both positive and negative examples."""
    return (col("n_positive") > 0) & (col("n_negative") > 0)


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("actual").isin(0, 1) & is_finite(col("score")))


def _thresholds(
    scored_df: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct score, ranked by descending score in `point`.

    `positives` and `negatives` count rows with a score equal to `threshold`, and `tp` and `fp`
    count rows at or above it. `n_positive` and `n_negative` are the group totals.
    """
    counts_df = scored_df.groupBy(*by, col("score").alias("threshold")).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
        *extra_aggregates,
    )
    increments = {"tp": col("positives"), "fp": col("negatives"), "point": lit(1)}
    totals_df = with_running_totals(counts_df, by, [desc("threshold")], increments)
    return totals_df.withColumnsRenamed(
        {"tp_total": "n_positive", "fp_total": "n_negative"}
    )


def _pair_counts() -> list[Column]:
    """Build aggregates over thresholds; `half_points` counts 2 per concordant pair, 1 per tie."""
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    weighted_pairs = multiply_as_decimal(
        col("negatives"), 2 * col("tp") - col("positives")
    )
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.sum(weighted_pairs).alias("half_points"),
        multiply_as_decimal(2 * n_positive, n_negative).alias("half_points_possible"),
    ]


def _roc_auc() -> Column:
    return try_divide(col("half_points").cast("double"), col("half_points_possible"))
