import math
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string, lit

from coppice.errors import InputError
from coppice.operators import cleaning, preprocessing
from coppice.operators.preprocessing import FeatureSlot, Preprocessor, impute_medians
from coppice.operators.statistics import compute_medians
from coppice.operators.weights import balanced_weights, per_tree_weights
from coppice.queries import preparation
from coppice.sources.artifacts import load_preprocessor, save_preprocessor
from coppice.sources.frames import read_table
from coppice.tasks import FRAUD
from tests.support import create_df, collect_sorted_tuples


def create_numeric_df(spark, *values):
    return create_df(spark, "x double", [(value,) for value in values])


def vectors(preprocessor, df):
    return [row[0] for row in df.select(preprocessor.vector(df)).collect()]


def test_median_of_even_count_averages_middle_values(spark):
    df = create_numeric_df(spark, 1, 2, 3, 4, None, math.nan, math.inf)
    assert [row.x for row in impute_medians(df, df, ["x"]).collect()] == [
        1,
        2,
        3,
        4,
        *[2.5] * 3,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact_when_input_exceeds_histogram_size(spark):
    rng, n_rows = np.random.default_rng(0), 300_000
    columns = {
        "skewed": rng.lognormal(0, 4, n_rows),
        "odd_count": np.append(rng.normal(size=n_rows - 1), math.nan),
        "gap_in_the_middle": np.repeat([-1e9, 7.0], n_rows // 2),
        "one_dominant_value": np.where(
            rng.random(n_rows) < 0.4, 0.0, rng.normal(0.5, 1, n_rows)
        ),
        "far_from_zero": 1e15 + rng.integers(0, 10**6, n_rows),
        "tiny_and_huge": rng.choice([-1, 1], n_rows)
        * 10.0 ** rng.uniform(-300, 300, n_rows),
        "ascending": np.arange(n_rows, dtype=float),
    }
    df = spark.createDataFrame(pa.table(columns))
    expected = {name: np.nanmedian(values) for name, values in columns.items()}
    assert compute_medians(df, list(columns)) == expected


def test_fit_does_not_coalesce_input(spark, monkeypatch):
    df = spark.range(0, 1000, numPartitions=40)
    monkeypatch.setattr(type(df), "coalesce", None)
    assert Preprocessor.fit(df, ["id"]).positions[0].fill == 499.5


def test_scaling_uses_population_stddev_after_imputation(spark):
    (slot,) = Preprocessor.fit(
        create_numeric_df(spark, 1, 2, 3, 10, None, None), ["x"]
    ).positions
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert slot[2:] == pytest.approx((2.5, imputed.mean(), imputed.std()))


def test_constant_column_is_centred_but_not_scaled(spark):
    preprocessor = Preprocessor.fit(create_numeric_df(spark, *[0.1] * 7, None), ["x"])
    assert vectors(preprocessor, create_numeric_df(spark, 0.1, 2.1, None)) == [
        [0.0],
        [2.0],
        [0.0],
    ]


@pytest.mark.parametrize("unit", [1e300, 1e-300])
def test_scaling_handles_extreme_magnitudes(spark, unit):
    df = create_numeric_df(spark, -unit, unit, None, None)
    scaled = np.ravel(vectors(Preprocessor.fit(df, ["x"]), df))
    assert scaled == pytest.approx([-math.sqrt(2), math.sqrt(2), 0, 0])


def test_column_without_finite_training_values_is_excluded(spark):
    train_df = create_df(spark, "x double, y double", [(None, 1), (math.nan, 3)])
    assert Preprocessor.fit(train_df, ["x", "y"]).terms == ["y"]
    assert collect_sorted_tuples(
        impute_medians(create_numeric_df(spark, 5), train_df, ["x"])
    ) == [(None,)]


def test_unseen_categories_encode_as_zeros(spark):
    preprocessor = Preprocessor.fit(
        create_df(spark, "c string", ["b", "🌲", "～", "b"]), categorical=["c"]
    )
    df = create_df(spark, "c string", ["🌲", "z", (None,)])
    assert preprocessor.terms == ["c=b", "c=～", "c=🌲"]
    assert vectors(preprocessor, df) == [[0, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert [row[0] for row in df.select(preprocessor.n_unseen(["c"])).collect()] == [
        0,
        1,
        1,
    ]


def test_one_hot_encoding_supports_high_cardinality_up_to_limit(spark, monkeypatch):
    df = spark.range(5000).select(format_string("%04d", "id").alias("c"))
    (vector,) = vectors(Preprocessor.fit(df, categorical=["c"]), df.where("c = '4321'"))
    assert (len(vector), sum(vector), vector.index(1)) == (5000, 1, 4321)
    monkeypatch.setattr(preprocessing, "MAX_CATEGORIES", 4999)
    with pytest.raises(InputError, match="distinct values"):
        Preprocessor.fit(df, categorical=["c"])


def test_preprocessor_save_load_round_trip(spark, folder):
    preprocessor = Preprocessor(
        (
            FeatureSlot("x", None, 0.1, 1 / 3, 1e-9),
            FeatureSlot("c", ""),
            FeatureSlot("c", "é"),
        )
    )
    save_preprocessor(spark, preprocessor, folder)
    assert load_preprocessor(spark, folder) == preprocessor
    with pytest.raises(InputError, match="lacks these columns: c"):
        preprocessor.vector(create_numeric_df(spark, 1))


def test_feature_and_label_columns_are_validated_against_schema(spark, tiny):
    transactions_df = read_table(spark, tiny, "card_transactions")
    for name in ("is_fraud", "age", "country"):
        with pytest.raises(InputError, match=f"lacks these columns: {name}"):
            cleaning.select_features_and_label(transactions_df.drop(name), FRAUD)
    with pytest.raises(InputError, match="must be numeric: hour"):
        cleaning.select_features_and_label(
            transactions_df.withColumn("hour", lit("noon")), FRAUD
        )


def test_drops_only_rows_with_missing_numeric_values(spark):
    schema = "`width (cm.)` float, note string, flag boolean, n smallint"
    df = create_df(
        spark,
        schema,
        [(math.inf, None, None, 1), (math.nan, "a", True, 2), (1, "a", True)],
    )
    assert collect_sorted_tuples(
        cleaning.drop_incomplete_rows(cleaning.select_numeric_columns(df))
    ) == [(math.inf, 1)]


def test_approx_medians_are_within_rank_error_bound(spark, small):
    features_pdf = preparation.feature_label_projection(spark, small).toPandas()
    for field, n_present, n_missing, median in preparation.approx_medians(
        spark, small
    ).collect():
        values = features_pdf[field].dropna()
        assert (n_present, n_missing) == (len(values), len(features_pdf) - len(values))
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * n_present + 1
        )


def test_balanced_weights():
    assert balanced_weights({0: 132, 1: 108}) == pytest.approx(
        {0: 0.909091, 1: 1.111111}
    )
    assert balanced_weights({1: 5}) == {1: 1.0}


def test_per_tree_weights_balance_each_bootstrap_sample(spark):
    df = create_df(
        spark, "id bigint, label int", [(i, int(i == 0)) for i in range(901)]
    )
    result = collect_sorted_tuples(per_tree_weights(df, "id", "label", 300))
    assert (
        collect_sorted_tuples(per_tree_weights(df.repartition(3), "id", "label", 300))
        == result
    )
    majority, minority = result[0::2], result[1::2]
    assert [row[:3] for row in majority] == [(tree, 0, 900) for tree in range(300)]
    assert fmean(row[3] for row in majority) == pytest.approx(900, abs=12)
    assert np.std([row[3] for row in majority]) == pytest.approx(30, abs=5)
    assert {0, 1, 2} <= {row[3] for row in minority}
    for (*_, n_majority, majority_weight), (*_, n_minority, minority_weight) in zip(
        majority, minority
    ):
        half_total = (n_majority + n_minority) / 2
        expected = (
            (half_total / n_majority, half_total / n_minority)
            if n_minority
            else (1.0, None)
        )
        assert (majority_weight, minority_weight) == expected
