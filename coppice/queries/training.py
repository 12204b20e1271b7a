"""Model training queries. Unless stated otherwise, 20% of the labelled rows are held out."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.operators.classifier import Classifier
from coppice.operators.training import TrainingSet
from coppice.plans import any_table, flowers, fraud, imbalance, serving, sweeps
from coppice.plans.tracked_sweeps import TrackedSweep, train_and_release
from coppice.session import run_in_parallel
from coppice.sources.data_folders import FileTable
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table
from coppice.sources.store import Store
from coppice.tasks import FLOWER, FRAUD, ForestParams


class _SimulatedFailure(Exception):
    """Raised to interrupt the first attempt in `resume_sweep`."""


def fraud_detection_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report holdout ROC-AUC and per-class precision, recall and F1 for a small random forest."""
    return fraud.detection_report(_read_transactions(spark, data_folder))


def fraud_train_compare(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the five fraud candidates on one split and score unlabelled rows with the best."""
    transactions = _read_transactions(spark, data_folder)
    unlabelled = transactions.filter(transactions[FRAUD.label].isNull())
    models_folder = work_folder(spark, "fraud_models")
    return fraud.train_and_compare(transactions, models_folder, unlabelled).results


def fraud_train_release(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train the five fraud candidates and log them in a copy of the store.

    The resulting production model scores the unlabelled rows.
    """
    transactions = _read_transactions(spark, data_folder)
    unlabelled = transactions.filter(transactions[FRAUD.label].isNull())
    store = Store(spark, data_folder).copy_to(
        work_folder(spark, "store"), borrow=["saved_models"]
    )
    return fraud.train_and_release(
        transactions, store, "fraud-release", unlabelled
    ).results.select(
        *("run_seq", "run_name", "experiment_id", "run_id", "n_train", "n_test"),
        *("accuracy", "roc_auc", "is_best", "production_version"),
    )


def fraud_derived_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every transaction with a model that derives a night flag and log distance."""
    output = work_folder(spark, "fraud_model")
    return fraud.train_with_derived_features(
        _read_transactions(spark, data_folder), output
    )


def smote_oversample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return SMOTE rows, each interpolated between two real rows, to balance the labelled data."""
    return imbalance.oversample(
        _read_transactions(spark, data_folder), work_folder(spark, "balanced")
    )


def compare_imbalance_remedies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare class weighting, SMOTE and threshold tuning for improving fraud recall."""
    return imbalance.compare_strategies(_read_transactions(spark, data_folder))


def train_inferred_columns(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare four random forests per table on the numeric flower and transaction columns."""

    def compare_models(table_name: str, label_col: str, *id_cols: str) -> DataFrame:
        df = read_table(spark, data_folder, table_name)
        models_folder = work_folder(spark, "models")
        return any_table.train_and_compare(
            df, label_col, id_cols, models_folder
        ).results.select(
            lit(table_name).alias("table_name"),
            *("run_seq", "run_name", "features", "n_dropped", "n_train", "n_test"),
            *("accuracy", "is_best"),
        )

    flower_results, transaction_results = run_in_parallel(
        spark,
        lambda: compare_models("flower_samples", FLOWER.label, FLOWER.key),
        lambda: compare_models(
            "card_transactions", FRAUD.label, FRAUD.key, "card_id", "merchant_id"
        ),
    )
    return flower_results.unionByName(transaction_results)


def fraud_train_and_score(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train a random forest on all labelled transactions and score the unlabelled ones."""
    return fraud.train_and_score(
        _read_transactions(spark, data_folder), work_folder(spark, "fraud_model")
    )


def forest_binary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score labelled transactions with a class-weighted random forest (150 trees, depth 8)."""
    return fraud.holdout_scores(
        _read_transactions(spark, data_folder), FRAUD.candidate("n150_d8")
    )


def forest_subsample_weighted(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score labelled transactions with 300 trees of depth 20, using per-tree class weights."""
    return fraud.holdout_scores(
        _read_transactions(spark, data_folder), FRAUD.candidate("n300_d20")
    )


def compare_model_families(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare random forest, logistic regression and boosted tree fraud models.

    All three use the same preprocessing.
    """
    return fraud.compare_families(_read_transactions(spark, data_folder))


def logistic_baseline(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a logistic fraud model to convergence on all labelled rows and return its coefficients."""
    return fraud.logistic_coefficients(_read_transactions(spark, data_folder))


def flower_train_compare(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train, save and compare the four flower candidates on one stratified split."""
    models_folder = work_folder(spark, "flower_models")
    return flowers.train_and_compare(
        _read_flower_samples(spark, data_folder), models_folder
    ).results


def forest_multiclass(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict class probabilities for labelled flowers with a random forest (200 trees, depth 5)."""
    return flowers.holdout_scores(
        _read_flower_samples(spark, data_folder), FLOWER.candidate("n200_d5")
    )


def model_save_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a random forest on all labelled flowers and predict before saving and after reloading."""
    return flowers.save_and_reload(
        _read_flower_samples(spark, data_folder), work_folder(spark, "flower_model")
    )


def cross_validated_search(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the four flower candidates using stratified five-fold cross-validation."""
    model_folder = work_folder(spark, "flower_model")
    return sweeps.cross_validate(
        _read_flower_samples(spark, data_folder), FLOWER, model_folder
    )


def train_from_pinned_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train a random forest only on flower files matching their pins; report counts and accuracy."""
    files = FileTable(read_table(spark, data_folder, "data_files"))
    pins = read_table(spark, data_folder, "file_pins")
    output = work_folder(spark, "pinned_model")
    return flowers.train_from_pinned_files(files, pins, output, FLOWER.csv_prefix)


def flower_train_release(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train the four flower candidates and log them as runs in a copy of the store.

    The best run is promoted to production.
    """
    samples = _read_flower_samples(spark, data_folder)
    store = Store(spark, data_folder).copy_to(
        work_folder(spark, "store"), borrow=["saved_models"]
    )
    return train_and_release(samples, FLOWER, store, "flower-release").select(
        *("run_seq", "run_name", "experiment_id", "run_id", "n_train", "n_test"),
        *("accuracy", "is_best", "production_version"),
    )


def resume_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Simulate a failure in a sweep's third fit, resume the sweep and return its runs."""

    def fit_or_fail(training_set: TrainingSet, candidate: ForestParams) -> Classifier:
        if candidate == FLOWER.candidates[2]:
            raise _SimulatedFailure
        return training_set.fit_forest(candidate)

    split_rows = sweeps.split_train_test(
        _read_flower_samples(spark, data_folder), FLOWER, stratified=False
    )
    sweep = TrackedSweep(
        Store(spark, work_folder(spark, "store")), FLOWER, "restart-drill"
    )
    with suppress(_SimulatedFailure):
        sweep.attempt(split_rows, fit_or_fail, parallelism=1)
    sweep.attempt(split_rows)
    return sweep.results().select(
        "attempt",
        "run_seq",
        "run_name",
        "status",
        "run_id",
        "n_test",
        "accuracy",
        "is_best",
    )


def train_release_serve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the model lifecycle in an empty store: train, release and score all requests by alias."""
    samples = _read_flower_samples(spark, data_folder)
    root = work_folder(spark, "store")
    requests = read_table(spark, data_folder, "predict_requests")
    train_and_release(samples, FLOWER, Store(spark, root), "first-release")
    output = work_folder(spark, "responses")
    predictions = serving.score_requests(
        requests, Store.existing(spark, root), FLOWER.address(), output
    )
    return predictions.drop("response")


def _read_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "card_transactions")


def _read_flower_samples(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "flower_samples")
