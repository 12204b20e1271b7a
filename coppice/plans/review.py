"""Rollback drill: evaluate the production model, rank runs, promote the runner-up, roll back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.operators import metrics
from coppice.operators.cleaning import select_labelled_rows
from coppice.operators.runs import find_experiment, rank_runs
from coppice.plans import releases
from coppice.plans.sweeps import predict_labelled
from coppice.sources.frames import create_local_dataframe
from coppice.sources.models import load_model
from coppice.sources.store import Store
from coppice.sources.tables import validate_token
from coppice.tasks import FLOWER, Task

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    version_before bigint, production_accuracy double, n_runs bigint, best_run_id string,
    runner_up_run_id string, new_version bigint, status string, version_after bigint
"""


def review_production(
    df: DataFrame, store: Store, release: str, task: Task = FLOWER
) -> DataFrame:
    """Run a release and rollback drill, and return a one-row summary of the outcome.

    Evaluates the production model on the labelled rows of `df` and writes the ranked runs of the
    task's experiment to the store's `ranked_runs` table. The runner-up is registered as a new
    version and promoted to production, which is then rolled back to the best run's version.

    The status is `rolled_back` on success; `not_registered` if the best run has no version, which
    leaves the runner-up in production; or `too_few_runs`, which leaves the registry unchanged.
    Rerunning with the same `release` name resumes an interrupted review.
    """
    validate_token(release)
    production_model = load_model(store, task.address(), before=release)
    experiment_id = find_experiment(store.experiments.read(), task.experiment)
    scored_df = predict_labelled(
        production_model.classifier, select_labelled_rows(df, task), task
    )
    accuracy = metrics.accuracy(scored_df).first().accuracy

    runs_df = store.training_runs.read().filter(col("experiment_id") == experiment_id)
    ranked_df = store.table("ranked_runs").replace(rank_runs(runs_df)).read()
    top_runs = sorted(
        ranked_df.filter(col("place") <= 2).collect(), key=lambda run: run.place
    )
    run_ids = [run.run_id for run in top_runs]
    outcome = {
        "version_before": production_model.version,
        "production_accuracy": accuracy,
        "n_runs": top_runs[0].n_runs if top_runs else 0,
        **dict(zip(("best_run_id", "runner_up_run_id"), run_ids)),
        "status": "too_few_runs",
        "version_after": production_model.version,
    }
    if len(top_runs) == 2:
        top_runs_df = runs_df.filter(col("run_id").isin(*run_ids))
        outcome |= _run_rollback_drill(
            store, releases.under_name(top_runs_df, task.model_name), release
        )
    return create_local_dataframe(store.spark, [outcome], _OUTCOME_SCHEMA)


def _run_rollback_drill(store: Store, top_runs_df: DataFrame, release: str) -> dict:
    promoted = releases.promote(store, top_runs_df, release, place=2).first()
    log.info("after the promotion, production is version %s", promoted.version_after)
    restored = releases.roll_back(store, top_runs_df).first()
    log.info("after the rollback, production is version %s", restored.version_after)
    return {
        "new_version": promoted.new_version,
        "status": restored.status,
        "version_after": restored.version_after,
    }
