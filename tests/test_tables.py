from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from coppice.errors import InputError
from coppice.sources.folders import Location, get_shared_folder, work_folder
from coppice.sources.store import Store
from coppice.sources.tables import Table
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id int, text string"


@pytest.fixture
def table(spark, folder):
    return Table(spark, f"{folder}/things", SCHEMA, ["id"])


def test_table_with_schema_reads_as_empty_before_first_write(spark, table, folder):
    assert table.read().columns == ["id", "text"]
    assert table.read().isEmpty()
    with pytest.raises(InputError):
        Table(spark, f"{folder}/unknown").read()


def test_writes_build_on_seed_data_without_modifying_it(spark, table):
    create_df(spark, SCHEMA, [(1, "first")]).write.parquet(f"{table.path}.parquet")
    table.append(create_df(spark, SCHEMA, [(2, "added")]))
    snapshot_df = table.read()
    table.upsert(create_df(spark, SCHEMA, [(1, "changed"), (3, "new")]))
    table.upsert(create_df(spark, SCHEMA, [(3, None)]))

    assert collect_sorted_tuples(table.read()) == [
        (1, "changed"),
        (2, "added"),
        (3, None),
    ]
    assert collect_sorted_tuples(table.compact().read()) == [
        (1, "changed"),
        (2, "added"),
        (3, None),
    ]
    assert collect_sorted_tuples(
        table.replace(table.read().filter("id = 2")).read()
    ) == [(2, "added")]
    assert collect_sorted_tuples(snapshot_df) == [(1, "first"), (2, "added")]
    assert collect_sorted_tuples(spark.read.parquet(f"{table.path}.parquet")) == [
        (1, "first")
    ]


def test_append_with_token_is_idempotent_across_compaction(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    table.append(create_df(spark, SCHEMA, [(2, "b")]), "batch-0").compact()
    table.append(create_df(spark, SCHEMA, [(2, "again")]), "batch-0")

    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(table.written_with("batch-0")) == [(2, "b")]
    assert collect_sorted_tuples(table.read(before="batch-0")) == [(1, "a")]
    with pytest.raises(InputError):
        table.append(table.read(), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "kept")]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("text", raise_error("disk full").cast("string"))
        )
    create_df(spark, SCHEMA, [(9, "never marked")]).write.parquet(
        f"{table.path}/revision=7"
    )

    assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    assert collect_sorted_tuples(
        table.append(create_df(spark, SCHEMA, [(2, "b")])).read()
    ) == [(1, "kept"), (2, "b")]


def test_tiered_compaction_of_appends_preserves_tokens(spark, table):
    for i in range(5):
        table.append(create_df(spark, SCHEMA, [(i, "a")]), str(i)).merge_appends(2)
    reopened_table = Table(spark, table.path)

    assert collect_sorted_tuples(reopened_table.read(), "id") == [
        (i,) for i in range(5)
    ]
    assert len({Path(file).parent for file in reopened_table.read().inputFiles()}) == 2
    assert collect_sorted_tuples(reopened_table.written_with("1")) == [(1, "a")]
    assert reopened_table.read(before="3").count() == 3


def test_writer_caches_directory_listing_but_sees_external_writes(
    spark, table, monkeypatch
):
    df = create_df(spark, SCHEMA, [(1, "a")])
    table.append(df, "batch-0")
    with monkeypatch.context() as patch:
        patch.setattr(Location, "names", None)
        for token in ("batch-1", "batch-1", "batch-2"):
            table.append(df, token).merge_appends(2)
    Table(spark, table.path).append(df, "other")

    assert table.has("other") and table.append(df).read().count() == 5


def test_read_only_view_rejects_writes(table):
    with pytest.raises(InputError, match="read-only"):
        table.read_only().upsert(table.read())
    assert not Path(table.path).exists()


def test_store_copy_is_independent_of_source(spark, tiny, folder):
    source_store = Store.existing(spark, tiny)
    copied_store = source_store.copy_to(folder, "experiments", borrow=["training_runs"])
    copied_store.experiments.replace(copied_store.experiments.read().limit(1))

    assert Store(spark, folder).experiments.read().count() == 1
    assert source_store.experiments.read().count() > 1
    assert (
        copied_store.training_runs.read().count()
        == source_store.training_runs.read().count()
    )
    with pytest.raises(InputError):
        Store.existing(spark, f"{folder}/mistyped")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_path = work_folder(spark, "job")
    second_path = work_folder(spark, "job")
    assert first_path != second_path
    assert (
        first_path.startswith(get_shared_folder(spark))
        and not Path(first_path).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
