"""Save and load fitted models.

An artifact is a directory containing everything needed for scoring: `positions`, a table of the
preprocessing state; `task.json`, with the class names and derived features; and either `model`, a
Spark ML pipeline model, or `trees`, a table with one row per tree. A model fitted on a bounded
sample stores that sample's keys in the `fit_keys` attachment.

Artifacts are written as revisions, so a partially written artifact is never loaded, and saving to
the same directory again supersedes the previous artifact.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from coppice.errors import ModelLoadError
from coppice.operators.classifier import Classifier
from coppice.operators.preprocessing import FEATURE_SLOTS_SCHEMA, Preprocessor
from coppice.operators.trees import (
    TREE_ROWS_SCHEMA,
    Trees,
    collect_trees,
    get_node_limit_error,
)
from coppice.sources.folders import Location
from coppice.sources.tables import RevisionLog
from coppice.tasks import DerivedFeature


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, folder: str
) -> None:
    """Save a fitted preprocessor as a standalone artifact."""
    with RevisionLog(spark, folder).new() as artifact_path:
        _write_feature_slots(spark, preprocessor, artifact_path)


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load a preprocessor that was saved standalone or as part of a classifier."""
    return _read_feature_slots(spark, _get_latest_revision_path(spark, folder))


def save_classifier(
    spark: SparkSession,
    classifier: Classifier,
    folder: str,
    attachments: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save the preprocessor, model and any attached tables as a single artifact."""
    with RevisionLog(spark, folder).new() as artifact_path:
        _write_feature_slots(spark, classifier.preprocessor, artifact_path)
        if isinstance(classifier.model, Trees):
            nodes = classifier.model.to_arrow()
            trees = pa.table(
                {"tree": pa.array(range(len(nodes)), pa.int32()), "nodes": nodes}
            )
            spark.createDataFrame(trees).write.parquet(f"{artifact_path}/trees")
        else:
            PipelineModel([classifier.model]).write().save(f"{artifact_path}/model")
        derivations = [asdict(derivation) for derivation in classifier.derivations]
        task = {"class_names": classifier.class_names, "derivations": derivations}
        Location(spark, f"{artifact_path}/task.json").create_file(json.dumps(task))
        for name, df in {
            "fit_keys": classifier.fit_keys,
            **(attachments or {}),
        }.items():
            if df is not None:
                df.write.parquet(f"{artifact_path}/attachments/{name}")


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the classifier most recently saved to `folder`."""
    try:
        artifact_path = _get_latest_revision_path(spark, folder)
        if Location(spark, f"{artifact_path}/trees").exists():
            trees_df = spark.read.schema(TREE_ROWS_SCHEMA).parquet(
                f"{artifact_path}/trees"
            )
            if limit_error := get_node_limit_error(trees_df):
                raise ModelLoadError(f"the forest in {folder} {limit_error}")
            model = collect_trees(trees_df)
        else:
            model = PipelineModel.load(f"{artifact_path}/model").stages[0]
        return Classifier(
            _read_feature_slots(spark, artifact_path),
            model,
            **_read_task(spark, artifact_path),
        )
    except (PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(f"the artifact in {folder} cannot be read") from error


def load_attachment(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table that was saved with a classifier."""
    return spark.read.parquet(
        f"{_get_latest_revision_path(spark, folder)}/attachments/{name}"
    )


def _get_latest_revision_path(spark: SparkSession, folder: str) -> str:
    revisions = RevisionLog(spark, folder).complete()
    if not revisions:
        raise ModelLoadError(f"there is no complete artifact in {folder}")
    return revisions[-1].path


def _read_task(spark: SparkSession, artifact_path: str) -> dict[str, tuple]:
    """Read class names and derived features from `task.json`; return `{}` if it is missing."""
    task_file = Location(spark, f"{artifact_path}/task.json")
    if not task_file.exists():
        return {}
    task = json.loads(task_file.text())
    derivations = tuple(DerivedFeature(**fields) for fields in task["derivations"])
    return {"class_names": tuple(task["class_names"]), "derivations": derivations}


def _write_feature_slots(
    spark: SparkSession, preprocessor: Preprocessor, artifact_path: str
) -> None:
    preprocessor.to_frame(spark).coalesce(1).write.parquet(f"{artifact_path}/positions")


def _read_feature_slots(spark: SparkSession, artifact_path: str) -> Preprocessor:
    slots = (
        spark.read.schema(FEATURE_SLOTS_SCHEMA)
        .parquet(f"{artifact_path}/positions")
        .collect()
    )
    return Preprocessor.from_records(sorted(slots, key=lambda slot: slot.feature_index))
