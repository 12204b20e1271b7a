"""Test that high-cardinality features yield sparse Spark ML vectors equal to the dense ones."""

import numpy as np
from pyspark.ml.linalg import SparseVector

from coppice.operators import preprocessing
from coppice.operators.preprocessing import FeatureSlot, Preprocessor
from coppice.plans import sweeps
from coppice.sources.frames import read_table
from coppice.tasks import BALANCED, FRAUD, ForestParams
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

SHOPS = ["", "missing", "é", *[f"shop {i}" for i in range(1000)]]
WIDE_PREPROCESSOR = Preprocessor(
    (
        FeatureSlot("amount", None, None, 10.0, 2.0),
        *[FeatureSlot("shop", shop) for shop in SHOPS],
        FeatureSlot("card", "debit"),
    )
)
SCHEMA = "amount double, shop string, card string"
ROWS = [
    (14, "shop 999", "debit"),
    (10, "", "gift"),
    (None, None, None),
    (0, "unseen"),
    (1, "é"),
]


def test_wide_vector_is_sparse_and_matches_dense_values(spark):
    df = create_df(spark, SCHEMA, ROWS)
    encoded_df = WIDE_PREPROCESSOR.with_ml_vector(df, "features")
    assert encoded_df.columns == [*df.columns, "features"]
    for sparse, dense in encoded_df.select(
        "features", WIDE_PREPROCESSOR.vector(df)
    ).collect():
        assert isinstance(sparse, SparseVector) and len(sparse.values) <= 3
        np.testing.assert_array_equal(sparse.toArray(), dense)


def test_streaming_encoding_matches_batch(spark, folder):
    create_df(spark, SCHEMA, ROWS[:2]).write.parquet(f"{folder}/in")
    stream_df = WIDE_PREPROCESSOR.with_ml_vector(
        spark.readStream.schema(SCHEMA).parquet(f"{folder}/in"), "v"
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/out", checkpointLocation=f"{folder}/progress"
    ).awaitTermination()
    batch_df = WIDE_PREPROCESSOR.with_ml_vector(spark.read.parquet(f"{folder}/in"), "v")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/out")
    ) == collect_sorted_tuples(batch_df)


def test_sparse_and_dense_vectors_give_same_forest_scores(spark, tiny, monkeypatch):
    split_df = sweeps.split_train_test(
        read_table(spark, tiny, "card_transactions"), FRAUD
    )

    def fit_and_score(is_sparse):
        forest = sweeps.build_training_set(split_df, FRAUD).fit_forest(
            ForestParams(5, 4, 2, BALANCED)
        )
        assert forest.preprocessor.is_sparse == is_sparse
        return collect_sorted_tuples(forest.score(split_df), "txn_id", "probability")

    dense_scores = fit_and_score(is_sparse=False)
    monkeypatch.setattr(preprocessing, "MAX_DENSE_CATEGORIES", 0)
    assert_same_rows(fit_and_score(is_sparse=True), dense_scores)
