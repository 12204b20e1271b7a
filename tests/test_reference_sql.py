"""Every query whose result SQL can state, against that SQL in DuckDB."""

import pytest

from coppice.queries import (
    files,
    files_sql,
    measures,
    measures_sql,
    preparation,
    preparation_sql,
    registry,
    registry_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from coppice.session import parallel_map
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql

REFERENCE_SQL = {
    files.load_transaction_files: files_sql.TRANSACTION_FILE_ROWS,
    files.load_flower_files: files_sql.FLOWER_FILE_ROWS,
    files.infer_file_schemas: files_sql.FILE_SCHEMAS,
    files.dataset_manifest: files_sql.MANIFEST,
    files.verify_pinned_files: files_sql.PIN_STATUSES,
    files.pin_data_files: files_sql.NEW_PINS,
    preparation.dataset_summary: preparation_sql.DATASET_SUMMARY,
    preparation.feature_label_projection: preparation_sql.FEATURES_AND_LABEL,
    preparation.numeric_complete_rows: preparation_sql.NUMERIC_COMPLETE_ROWS,
    preparation.impute_median: preparation_sql.MEDIAN_IMPUTED_NUMERICS,
    preparation.impute_constant: preparation_sql.IMPUTED_CATEGORIES,
    preparation.standard_scale: preparation_sql.SCALED_MEASUREMENTS,
    preparation.one_hot_encode: preparation_sql.ENCODED_CATEGORIES,
    preparation.column_transform: preparation_sql.FEATURE_VECTORS,
    preparation.fit_preprocessor: preparation_sql.PREPROCESSOR_POSITIONS,
    preparation.apply_saved_preprocessor: preparation_sql.PRODUCTION_FEATURE_VECTORS,
    preparation.class_weight_balanced: preparation_sql.BALANCED_WEIGHTS,
    scoring.validate_requests: scoring_sql.REQUEST_ERRORS,
    scoring.bind_request_features: scoring_sql.REQUEST_FEATURES,
    scoring.score_transactions: scoring_sql.TRANSACTION_SCORES,
    scoring.evaluate_aliased_models: scoring_sql.ALIAS_ACCURACIES,
    scoring.saved_model_report: scoring_sql.SAVED_MODEL_REPORTS,
    scoring.compare_live_versions: scoring_sql.LIVE_VERSION_AGREEMENT,
    scoring.report_by_merchant: scoring_sql.MERCHANT_REPORTS,
    measures.train_test_accuracy: measures_sql.TRAIN_TEST_ACCURACY,
    measures.confusion_matrix: measures_sql.CONFUSION_MATRIX,
    measures.classification_report: measures_sql.CLASSIFICATION_REPORT,
    measures.report_averages: measures_sql.REPORT_AVERAGES,
    measures.roc_auc: measures_sql.ROC_AUC,
    measures.roc_curve: measures_sql.ROC_CURVE,
    measures.pr_auc: measures_sql.PR_AUC,
    measures.tune_threshold: measures_sql.BEST_F1_THRESHOLDS,
    measures.recall_at_precision: measures_sql.RECALL_AT_PRECISION,
    measures.select_by_metric: measures_sql.BEST_RUNS_BY_METRIC,
    measures.prediction_vs_actual: measures_sql.LATE_OUTCOMES,
    runs.log_runs: runs_sql.MERGED_RUNS,
    runs.log_params: runs_sql.RESOLVED_PARAMS,
    runs.log_metrics: runs_sql.LATEST_METRICS,
    runs.experiment_runs: runs_sql.EXPERIMENT_RUNS,
    runs.run_leaderboard: runs_sql.LEADERBOARD,
    runs.best_run: runs_sql.BEST_RUNS,
    runs.run_names: runs_sql.RUN_NAMES,
    runs.overfit_by_candidate: runs_sql.OVERFITTING_BY_PARAMS,
    registry.resolve_alias: registry_sql.RESOLVED_ALIASES,
    registry.version_for_run: registry_sql.VERSIONS_OF_RUNS,
    registry.production_review: registry_sql.PRODUCTION_REVIEW,
    streams.stream_scoring: streams_sql.RESPONSES,
    streams.stream_alias_switch: streams_sql.RESPONSES_AROUND_DEPLOYMENT,
    streams.stream_transaction_scoring: streams_sql.FRAUD_ALERTS,
    streams.stream_file_loading: streams_sql.FILE_LEDGER,
    streams.stream_run_tracking: streams_sql.RUN_STATES,
    streams.stream_alias_state: streams_sql.CURRENT_ALIASES,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}


@pytest.fixture(scope="module")
def large_session(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_on_sample_tables_and_on_odd_ones_as_if_large(
    spark, large_session, small, odd, query
):
    def check(case):
        session, data_folder = case
        assert_matches_sql(
            query(session, data_folder), REFERENCE_SQL[query], data_folder
        )

    parallel_map(spark, check, [(spark, small), (large_session, odd)])
