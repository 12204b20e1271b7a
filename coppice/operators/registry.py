"""Model registry queries: versions, aliases and addresses.

An alias event is valid only if its model name and version are registered. An alias points to the
version in its latest valid event, ordered by `set_at` and then `event_id`.

Events, calls and runs may be skewed towards one model or experiment. In joins on these keys, both
sides read directly from a shuffle, so adaptive query execution (AQE) splits the skewed partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from coppice.functions.addresses import address_form, build_alias_uri, build_run_uri
from coppice.functions.text import is_non_empty
from coppice.operators.ordering import (
    with_lag_and_lead,
    with_row_numbers,
    with_running_totals,
)

VERSION_KEY = ["model_name", "version"]
ALIAS_KEY = ["model_name", "alias"]


def get_current_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest valid event per model name and alias, with its version's run and artifact."""
    valid_df = events.join(versions, VERSION_KEY)
    latest_event = F.max(
        struct("set_at", "event_id", "version", "run_id", "model_path")
    )
    return (
        valid_df.groupBy(*ALIAS_KEY)
        .agg(latest_event.alias("latest"))
        .select(*ALIAS_KEY, "latest.*")
    )


def validate_alias_events(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate alias events and flag them as `applied` if their model version is registered."""
    registered_df = versions.select(*VERSION_KEY, lit(True).alias("applied"))
    return (
        events.distinct()
        .join(registered_df, VERSION_KEY, "left")
        .fillna(False, "applied")
    )


def alias_history(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return distinct events with `applied`, `previous_version`, `replaced_at` and `is_current`."""
    validated_df = validate_alias_events(events, versions)
    history_df = with_lag_and_lead(
        validated_df, [*ALIAS_KEY, "applied"], ["set_at", "event_id"], ["version"]
    )
    applied = col("applied")
    return history_df.select(
        "event_id",
        "model_name",
        "alias",
        "version",
        "set_at",
        "applied",
        when(applied, col("previous.version")).alias("previous_version"),
        when(applied, col("next.set_at")).alias("replaced_at"),
        (applied & col("next").isNull()).alias("is_current"),
    )


def with_model_name(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add the `model_name` that each run's experiment releases under, or null if there is none."""
    return runs.join(
        experiments.select("experiment_id", "model_name"), "experiment_id", "left"
    )


def with_versions_of_run(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the version count and highest `version` registered for each `run_id` and `model_name`."""
    version_stats_df = versions.groupBy("run_id", "model_name").agg(
        F.max("version").alias("version"), count("*").alias("n_versions")
    )
    return runs.join(version_stats_df, ["run_id", "model_name"], "left").fillna(
        0, "n_versions"
    )


def get_max_versions(versions: DataFrame) -> DataFrame:
    """Return the `highest_version` of each registered `model_name`."""
    return versions.groupBy("model_name").agg(F.max("version").alias("highest_version"))


def with_next_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each call a sequential `version` after its model's highest, without filling gaps.

    The highest version seeds the model's running total: its timestamp is null, so it sorts before
    all calls. This avoids a join on the model name.
    """
    combined_df = requests.unionByName(
        get_max_versions(versions), allowMissingColumns=True
    )
    increments = {"version": coalesce("highest_version", lit(1))}
    versioned_df = with_running_totals(
        combined_df, ["model_name"], ["called_at", "call_id"], increments
    )
    return versioned_df.filter(col("highest_version").isNull()).select(
        *requests.columns, "version"
    )


def resolve_addresses(
    df: DataFrame, runs: DataFrame, versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the `form` of each `address` and the `run_id`, `model_path` and `version` it resolves to.

    Each resolvable address appears once in a lookup table, so a single join handles all forms.
    """
    # Addresses are split on the last '@', so an alias containing '@' cannot be referenced.
    aliases_df = get_current_aliases(
        events.filter(~col("alias").contains("@")), versions
    )
    artifact_runs_df = runs.filter(col("model_path").isNotNull())
    artifacts_df = artifact_runs_df.groupBy("model_path").agg(
        F.min("run_id").alias("run_id")
    )
    null_version = lit(None).cast("bigint").alias("version")
    targets = {
        "alias": (
            aliases_df,
            build_alias_uri(col("model_name"), col("alias")),
            "version",
        ),
        "run": (artifact_runs_df, build_run_uri(col("run_id")), null_version),
        "path": (artifacts_df, col("model_path"), null_version),
    }
    by_alias_df, by_run_df, by_path_df = (
        target_df.select(
            lit(form).alias("form"),
            address.alias("address"),
            "run_id",
            "model_path",
            version,
        )
        for form, (target_df, address, version) in targets.items()
    )
    classified_df = df.withColumn("form", address_form(col("address")))
    return classified_df.join(
        by_alias_df.union(by_run_df).union(by_path_df), ["form", "address"], "left"
    )


def renumber_versions(versions: DataFrame) -> DataFrame:
    """Add `new_version`, numbering each model's versions consecutively from 1 in version order."""
    numbered_df = with_row_numbers(versions, ["model_name"], ["version"], "new_version")
    return numbered_df.drop("new_version_total")
