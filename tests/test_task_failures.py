"""Test that results are unchanged when every task reading the input fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from coppice.operators.curves import roc_curve
from coppice.operators.deep_forest import grow_forest
from coppice.operators.splits import split
from coppice.sources.tables import Table
from coppice.tasks import SEED, ForestParams
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    score = pmod(xxhash64("id"), lit(50)) / 50
    return spark.range(0, 400, numPartitions=2).select(
        col("id").alias("key"),
        (col("id") % 2).cast("int").alias("actual"),
        score.alias("score"),
    )


@pytest.fixture
def flaky(rows):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")
            yield batch.slice(100)

    return rows.mapInArrow(fail_first_attempt, rows.schema)


@pytest.mark.parametrize(
    "operator", [roc_curve, lambda rows: split(rows, "key", "actual")]
)
def test_operators_are_unaffected_by_task_retries(rows, flaky, operator):
    assert collect_sorted_tuples(operator(flaky)) == collect_sorted_tuples(
        operator(rows)
    )


def test_table_append_is_unaffected_by_task_retries(spark, rows, flaky, folder):
    assert collect_sorted_tuples(
        Table(spark, folder).append(flaky).read()
    ) == collect_sorted_tuples(rows)


def test_forest_training_is_unaffected_by_task_retries(rows, flaky):
    def train_forest(df):
        train_df = df.withColumns({"label": col("actual"), "vector": array("score")})
        return grow_forest(train_df, 2, ForestParams(3, 2), None, SEED).to_arrow()

    assert train_forest(flaky) == train_forest(rows)
