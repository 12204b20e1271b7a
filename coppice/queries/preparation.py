"""Data preparation queries: cleaning, train/test splits, preprocessing and class weights.

Queries that fit on "training rows" without making a split use all labelled rows.
"""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import cleaning, preprocessing, splits, weights
from coppice.operators.cleaning import has_label
from coppice.operators.preprocessing import Preprocessor
from coppice.operators.relational import deduplicate
from coppice.operators.statistics import approximate_medians
from coppice.sources.artifacts import save_preprocessor
from coppice.sources.folders import checkpoint, work_folder
from coppice.sources.frames import read_table
from coppice.sources.models import load_model
from coppice.sources.store import Store
from coppice.tasks import FLOWER, FRAUD


def dataset_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize the size, fraud rate and completeness of the transaction table."""
    summary_df = cleaning.summarize(_read_transactions(spark, data_folder), FRAUD)
    return summary_df.withColumnsRenamed(
        {"n_positive": "n_fraud", "positive_share": "fraud_share"}
    )


def feature_label_projection(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select the numeric features, categorical features and `label` of labelled transactions."""
    return cleaning.select_features_and_label(
        _read_transactions(spark, data_folder), FRAUD
    )


def numeric_complete_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select the numeric columns of the flower samples, then drop rows with missing values."""
    return cleaning.drop_incomplete_rows(
        cleaning.select_numeric_columns(_read_flower_samples(spark, data_folder))
    )


def holdout_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split all flower samples, flagging exactly 20% (rounded up) as `is_test`."""
    return splits.split(
        _read_flower_samples(spark, data_folder).select(FLOWER.key, FLOWER.label),
        FLOWER.key,
    )


def stratified_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split labelled transactions, flagging 20% as `is_test` while preserving class proportions."""
    labelled_df = checkpoint(
        cleaning.select_labelled_keys(_read_transactions(spark, data_folder), FRAUD)
    )
    return splits.split(labelled_df, FRAUD.key, FRAUD.label)


def impute_median(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute missing numeric features in all transactions with the exact training medians."""
    df = checkpoint(
        _read_distinct_transactions(spark, data_folder, *FRAUD.numeric, FRAUD.label)
    )
    imputed_df = preprocessing.impute_medians(
        df, df.filter(has_label(FRAUD)), FRAUD.numeric
    )
    return imputed_df.drop(FRAUD.label)


def approx_medians(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the training medians from histograms, with a rank error of at most 0.1%."""
    labelled_df = _read_transactions(spark, data_folder).filter(has_label(FRAUD))
    numeric_df = deduplicate(labelled_df, FRAUD.key, *FRAUD.numeric).drop(FRAUD.key)
    return approximate_medians(checkpoint(numeric_df), FRAUD.numeric)


def impute_constant(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute null categorical features in all transactions with the constant `missing`."""
    df = _read_distinct_transactions(spark, data_folder, *FRAUD.categorical)
    return preprocessing.impute_categories(df, FRAUD.categorical)


def standard_scale(spark: SparkSession, data_folder: str) -> DataFrame:
    """Standardize all flower measurements using the training mean and standard deviation."""
    samples = _read_flower_samples(spark, data_folder)
    scaler = Preprocessor.fit(
        samples.filter(has_label(FLOWER)), FLOWER.numeric, impute=False
    )
    return samples.select(
        FLOWER.key, *[scaler.scaled(name).alias(name) for name in FLOWER.numeric]
    )


def one_hot_encode(spark: SparkSession, data_folder: str) -> DataFrame:
    """One-hot encode each transaction's categories and count those not seen in training."""
    train_df = _read_transactions(spark, data_folder).filter(has_label(FRAUD))
    encoder = Preprocessor.fit(train_df, categorical=FRAUD.categorical)
    df = _read_distinct_transactions(spark, data_folder, *FRAUD.categorical)
    return df.select(
        FRAUD.key,
        encoder.vector(df).alias("encoded"),
        encoder.n_unseen(FRAUD.categorical).alias("n_unseen"),
    )


def column_transform(spark: SparkSession, data_folder: str) -> DataFrame:
    """Vectorize all transactions: imputed and scaled numeric features, then encoded categories."""
    df = checkpoint(
        cleaning.select_feature_rows(
            _read_transactions(spark, data_folder), FRAUD, FRAUD.label
        )
    )
    preprocessor = Preprocessor.fit(
        df.filter(has_label(FRAUD)), FRAUD.numeric, FRAUD.categorical
    )
    return df.select(FRAUD.key, FRAUD.label, preprocessor.vector(df).alias("features"))


def fit_preprocessor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and save a preprocessor for other jobs, and return the metadata of each vector slot."""
    train_df = checkpoint(
        cleaning.select_labelled_rows(_read_transactions(spark, data_folder), FRAUD)
    )
    preprocessor = Preprocessor.fit(train_df, FRAUD.numeric, FRAUD.categorical)
    save_preprocessor(spark, preprocessor, work_folder(spark, "preprocessor"))
    return preprocessor.to_frame(spark)


def apply_saved_preprocessor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Vectorize all transactions with the production model's preprocessor, without refitting."""
    preprocessor = load_model(
        Store(spark, data_folder), FRAUD.address()
    ).classifier.preprocessor
    df = cleaning.select_feature_rows(_read_transactions(spark, data_folder), FRAUD)
    return df.select(FRAUD.key, preprocessor.vector(df).alias("features"))


def class_weight_balanced(spark: SparkSession, data_folder: str) -> DataFrame:
    """Weight each labelled transaction so that both classes have the same total weight."""
    labelled_df = cleaning.select_labelled_keys(
        _read_transactions(spark, data_folder), FRAUD
    )
    return weights.with_balanced_weights(checkpoint(labelled_df), FRAUD.label)


def class_weight_subsample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute balanced class weights for each of 300 bootstrap samples of labelled transactions."""
    labelled_df = cleaning.select_labelled_keys(
        _read_transactions(spark, data_folder), FRAUD
    )
    n_trees = FRAUD.candidate("n300_d20").n_estimators
    return weights.per_tree_weights(labelled_df, FRAUD.key, FRAUD.label, n_trees)


def _read_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "card_transactions")


def _read_distinct_transactions(
    spark: SparkSession, data_folder: str, *columns: str
) -> DataFrame:
    return deduplicate(_read_transactions(spark, data_folder), FRAUD.key, *columns)


def _read_flower_samples(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "flower_samples")
