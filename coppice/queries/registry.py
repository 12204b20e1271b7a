"""Queries on the model registry. Those that modify it run against a copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.functions.addresses import build_alias_uri
from coppice.operators import registry
from coppice.plans.review import review_production
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table
from coppice.sources.store import Store


def resolve_alias(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve every alias to its current version, run, artifact path and model URI."""
    store = Store.existing(spark, data_folder)
    model_uri = build_alias_uri(col("model_name"), col("alias")).alias("model_uri")
    aliases_df = registry.get_current_aliases(
        store.alias_events.read(), store.model_versions.read()
    )
    return aliases_df.select(
        "model_name", "alias", "version", "run_id", "model_path", model_uri
    )


def version_for_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Look up the versions registered from each run under its experiment's model name."""
    store = Store.existing(spark, data_folder)
    runs_df = registry.with_model_name(
        store.training_runs.read(), store.experiments.read()
    )
    run_versions_df = registry.with_versions_of_run(
        runs_df, store.model_versions.read()
    )
    return run_versions_df.select("run_id", "model_name", "version", "n_versions")


def production_review(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the flower model's rollback drill: evaluate, rank, promote the runner-up, roll back."""
    samples = read_table(spark, data_folder, "flower_samples")
    return review_production(samples, _copy_store(spark, data_folder), "release-drill")


def _copy_store(spark: SparkSession, data_folder: str) -> Store:
    """Create a working copy of the store with its own model versions and aliases."""
    shared_tables = ("experiments", "training_runs", "saved_models")
    return Store.existing(spark, data_folder).copy_to(
        work_folder(spark, "store"), borrow=shared_tables
    )
