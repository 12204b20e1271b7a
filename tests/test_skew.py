"""Test that skew-aware operators match plain windows and joins while distributing hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from coppice.functions import strict_json
from coppice.operators.ordering import (
    with_lag_and_lead,
    with_row_numbers,
    with_running_totals,
    with_next_ids,
)
from coppice.operators.relational import top_n_per_group, join_lookup
from coppice.queries import measures, preparation, runs, scoring
from tests.support import (
    get_executed_plan,
    create_df,
    session_settings,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = rng.choices(["hot", None, *"abcdefgh"], weights=[60, 25, *[2] * 8], k=2000)
    rows = [
        (key, rng.randrange(5), row_id, rng.randrange(9))
        for row_id, key in enumerate(keys)
    ]
    return create_df(spark, "key string, day int, id int, amount int", rows)


def test_running_totals_match_window_sums(skewed):
    order_by = [desc("day"), "id"]
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(Window.partitionBy("key").orderBy(*order_by)),
        F.sum("amount").over(Window.partitionBy("key")),
    )
    assert collect_sorted_tuples(
        with_running_totals(skewed, ["key"], order_by, {"sum": col("amount")})
    ) == collect_sorted_tuples(expected_df)


def test_lag_and_lead_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("day", "id")
    row_struct = struct("day", "id", "amount")
    expected_df = skewed.select(
        "*", lag(row_struct).over(window), lead(row_struct).over(window)
    )
    assert collect_sorted_tuples(
        with_lag_and_lead(skewed, ["key"], ["day", "id"], ["amount"])
    ) == collect_sorted_tuples(expected_df)


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    numbered_df = with_row_numbers(skewed, ["key"], ["id"], "n").withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in numbered_df.collect() if row.key == "hot"}) >= 3


def test_next_ids_are_consecutive_after_max_existing_id(spark, skewed):
    existing_df = create_df(spark, "serial bigint", [(3,), (41,)])
    numbered_df = with_next_ids(skewed, "serial", ["id"], existing_df)
    assert collect_sorted_tuples(numbered_df, "id", "serial") == [
        (i, i + 42) for i in range(2000)
    ]
    assert with_next_ids(
        skewed.limit(0), "serial", ["id"], existing_df.limit(0)
    ).isEmpty()


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_n_per_group(skewed, ["key"], ["id"], 2))
    assert "row_number(), 2, Partial" in plan[plan.index("Exchange") :]


def test_lookup_join_splits_skewed_partition(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, numPartitions=16).select(
        join_key, xxhash64("id").alias("payload")
    )
    with session_settings(
        spark, SKEW_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert "skew=true" in get_executed_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(
    "query, pushed, unread",
    [
        (measures.classification_report, "EqualTo(is_test,true)", "score"),
        (measures.approx_roc_curve, "In(actual, [0,1])", "txn_id"),
        (preparation.feature_label_projection, "In(is_fraud, [0,1])", "memo"),
        (preparation.numeric_complete_rows, "IsNotNull(target)", "remark"),
        (runs.experiment_runs, "EqualTo(experiment_id,", "params"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny, query, pushed, unread
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(query(spark, tiny))
    assert pushed in plan
    assert f"{unread}:" not in plan


def test_typical_request_is_parsed_once_in_jvm(spark, tiny, monkeypatch):
    monkeypatch.setattr(strict_json, "abridged", None)
    plan = get_executed_plan(scoring.bind_request_features(spark, tiny))
    assert plan.count("from_json") == 1


def create_skewed_df(spark, schema, n_rows):
    """Generate rows from 1,000 keys. After the first 1,000 rows, a third share one hot key."""
    key = expr("if(id >= 1000 AND id % 3 = 0, 0, id % 1000)")
    exprs_by_type = {
        "string": key.cast("string"),
        "bigint": key,
        "timestamp_ntz": timestamp_seconds(xxhash64("id") % 10**9).cast(
            "timestamp_ntz"
        ),
    }
    kind = expr("if(id % 7 < 3, 'register', 'metric')")
    exprs_by_name = {
        "event_id": xxhash64("id"),
        "call_id": xxhash64("id"),
        "kind": kind,
    }
    columns = [
        exprs_by_name.get(
            field.name, exprs_by_type.get(field.dataType.simpleString(), lit(None))
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0, n_rows, numPartitions=16).select(columns)
