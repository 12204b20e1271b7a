"""Relational helpers shared by the corpus operators."""

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, max_by, struct, to_json

from coppice.errors import InputError
from coppice.sources.folders import checkpoint

MAX_BROADCAST_ROWS = 1_000_000


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and, for each id, keep the row whose text sorts last.

    The ids are checked for duplicates first, so texts are not shuffled when ids are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs_with_id
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and clean up the upstream shuffle files.

    Spark would otherwise keep them until a later garbage collection, alongside the next step's.
    """
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def broadcast_if_small(df: DataFrame, size: Column | None = None) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    `df` is counted, so it should be checkpointed, and its rows should hold only a few numbers each.
    Broadcasting avoids shuffling the large side of a join. Otherwise both sides are shuffled, and
    adaptive query execution splits skewed keys. A row that holds an array counts as `size` rows.
    """
    n_rows = df.count() if size is None else df.select(F.sum(size)).first()[0] or 0
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fold_from_doc_id(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` as a string, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
