"""Class imbalance jobs for fraud: SMOTE oversampling and a comparison of common strategies."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from coppice.operators import cleaning, curves
from coppice.operators.curves import DEFAULT_THRESHOLD
from coppice.operators.oversampling import generate_smote_rows
from coppice.operators.training import TrainingSet
from coppice.plans import sweeps
from coppice.session import run_in_parallel
from coppice.sources.folders import checkpoint
from coppice.sources.frames import create_local_dataframe
from coppice.sources.tables import Table
from coppice.tasks import BALANCED, FRAUD, ForestParams

BASELINE_FOREST = ForestParams(50, 5)
WEIGHTED_FOREST = ForestParams(50, 5, class_weight=BALANCED)

_STRATEGIES_SCHEMA = "remedy string, forest string, n_fit bigint, threshold double"


def oversample(transactions: DataFrame, output_path: str) -> DataFrame:
    """Balance the labelled transactions with SMOTE and return the synthetic rows with source keys.

    Writes the key and `features` of every real row to `<output_path>/balanced`, along with the
    synthetic rows, which are flagged by `is_synthetic`. A rerun overwrites the table.
    """
    training = TrainingSet(
        checkpoint(cleaning.select_labelled_rows(transactions, FRAUD)), FRAUD
    )
    column_mapping = {
        "key": FRAUD.key,
        "label": FRAUD.label,
        "vector": "features",
        "base_key": f"base_{FRAUD.key}",
        "neighbour_key": f"neighbour_{FRAUD.key}",
    }
    synthetic_df = generate_smote_rows(
        training.vectors, training.class_sizes
    ).withColumnsRenamed(column_mapping)
    real_df = training.vectors.withColumnsRenamed(column_mapping)
    balanced_df = real_df.unionByName(synthetic_df, allowMissingColumns=True)
    table = Table(transactions.sparkSession, f"{output_path}/balanced")
    table.replace(
        balanced_df.withColumn("is_synthetic", col("synthetic_id").isNotNull())
    )
    return table.read().filter("is_synthetic").select(synthetic_df.columns)


def compare_strategies(transactions: DataFrame) -> DataFrame:
    """Compare a small forest's test metrics: baseline, class weights, SMOTE and a tuned threshold.

    All strategies share the same split and preprocessing. Oversampling and threshold tuning use
    only the training rows.
    """
    spark = transactions.sparkSession
    split_df = sweeps.split_train_test(transactions, FRAUD)
    training = sweeps.build_training_set(split_df, FRAUD)
    balanced = training.oversampled()
    fit_functions = {
        "plain": lambda: training.fit_forest(BASELINE_FOREST),
        "weighted": lambda: training.fit_forest(WEIGHTED_FOREST),
        "oversampled": lambda: balanced.fit_forest(BASELINE_FOREST),
    }
    forests = dict(zip(fit_functions, run_in_parallel(spark, *fit_functions.values())))
    best_f1_df = curves.best_f1_threshold(
        sweeps.predict_labelled(forests["plain"], training.rows, FRAUD)
    )
    # The best-F1 threshold is inclusive but predictions use `>`, so take the next lower float.
    tuned_threshold = math.nextafter(best_f1_df.first().threshold, -math.inf)
    strategies = [
        ("none", "plain", training.n_rows, DEFAULT_THRESHOLD),
        ("class_weight", "weighted", training.n_rows, DEFAULT_THRESHOLD),
        ("smote", "oversampled", balanced.n_rows, DEFAULT_THRESHOLD),
        ("threshold", "plain", training.n_rows, tuned_threshold),
    ]
    records = [
        dict(zip(("remedy", "forest", "n_fit", "threshold"), row)) for row in strategies
    ]
    strategies_df = broadcast(
        create_local_dataframe(spark, records, _STRATEGIES_SCHEMA)
    )

    scored_df = sweeps.predict_labelled_by_model(
        forests, split_df.filter("is_test"), FRAUD, "forest"
    )
    predicted_label = (col("score") > col("threshold")).cast("int")
    predictions_df = scored_df.join(strategies_df, "forest").withColumn(
        "predicted", predicted_label
    )
    report_df = curves.binary_report(predictions_df.drop("threshold"), ["remedy"]).join(
        strategies_df, "remedy"
    )
    return report_df.select(
        "remedy",
        "n_fit",
        col("n_rows").alias("n_test"),
        *("threshold", "tp", "fp", "fn", "tn", "recall", "f1", "roc_auc"),
    )
