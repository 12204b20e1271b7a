"""Output tables with atomic overwrite, append and upsert on plain files.

Each write goes to a new `revision=<n>` subdirectory and is committed by creating a marker file:

    scores/revision=1/part-....parquet      scores/_1.replace.
    scores/revision=2/part-....parquet      scores/_2.append.batch-7

As a result, a failed write leaves the table unchanged, a job can read the table it is writing,
and nothing is ever deleted. A write may have an idempotency token; repeating a token is a no-op,
which makes restarts safe. A table supports only one writer at a time.

A revision marked `_<n>.merge.<first>` compacts the appends from revision `first` onward and is
read instead of them.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from coppice.errors import InputError
from coppice.sources.folders import Location
from coppice.sources.frames import create_local_dataframe

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
MERGE = "merge"

_REVISION = "revision"
_KEY_MARKER = "_key."
_TOKEN_PATTERN = r"[A-Za-z0-9_.-]{0,100}"
_FOLDER_PATTERN = re.compile(rf"{_REVISION}=(\d+)")
_MARKER_PATTERN = re.compile(
    rf"_(\d+)\.({REPLACE}|{APPEND}|{UPSERT}|{MERGE})\.({_TOKEN_PATTERN})"
)


class Revision(NamedTuple):
    number: int
    kind: str
    token: str
    path: str

    def carries(self, token: str | None) -> bool:
        return self.kind != MERGE and self.token == token


def validate_token(token: str) -> None:
    """Raise `InputError` unless `token` is valid for use in a marker file name."""
    if not token or not re.fullmatch(_TOKEN_PATTERN, token):
        raise InputError(
            f"{token!r} must be 1 to 100 ASCII letters, digits, '_', '.' or '-'"
        )


class RevisionLog:
    """A cached log of a directory's revisions, refreshed only if another writer has started one.

    A long-lived writer therefore makes a small, constant number of file system calls per write.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._complete: list[Revision] = []
        self._last_begun: int | None = None

    def complete(self) -> list[Revision]:
        """Return the committed revisions, oldest first."""
        last_committed = self._complete[-1].number if self._complete else 0
        if (
            self._last_begun != last_committed
            or Location(self._spark, self._path(last_committed + 1)).exists()
        ):
            names = Location(self._spark, self._folder).names()
            markers = filter(None, map(_MARKER_PATTERN.fullmatch, names))
            self._complete = sorted(
                self._revision(int(m[1]), m[2], m[3]) for m in markers
            )
            started = [
                int(match[1])
                for match in filter(None, map(_FOLDER_PATTERN.fullmatch, names))
            ]
            self._last_begun = max(
                started + [r.number for r in self._complete], default=0
            )
        return self._complete

    @contextmanager
    def new(self, kind: str = REPLACE, token: str = "") -> Iterator[str]:
        """Yield the path of a new revision, and commit it if the block succeeds."""
        if token:
            validate_token(token)
        committed = self.complete()
        self._last_begun += 1
        revision = self._revision(self._last_begun, kind, token)
        yield revision.path
        Location(
            self._spark, f"{self._folder}/_{revision.number}.{kind}.{token}"
        ).create_file()
        self._complete = [*committed, revision]

    def _revision(self, number: int, kind: str, token: str) -> Revision:
        return Revision(number, kind, token, self._path(number))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{_REVISION}={number}"


class Table:
    """A versioned table stored in the directory `path`.

    If `<path>.parquet` exists, it provides the table's initial rows and is never modified.
    `schema` allows reading the table before its first write; `key` is required only for upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.file_format = file_format
        self.is_writable = True
        self._history = RevisionLog(spark, path)

    def read_only(self) -> "Table":
        """Return a read-only view of this table."""
        view = copy(self)
        view.is_writable = False
        return view

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table's contents with `df`."""
        return self._write(df, REPLACE, "")

    def append(self, df: DataFrame, token: str = "") -> "Table":
        """Append `df`, unless a write with this token is already committed."""
        return self._write(df, APPEND, token)

    def append_new(self, df: DataFrame, key: str) -> "Table":
        """Append the rows of `df` whose key is not already in the table."""
        existing_df = self.read()
        return self.append(
            df.join(existing_df, key, "left_anti").select(existing_df.columns)
        )

    def upsert(self, df: DataFrame, token: str = "") -> "Table":
        """Insert or update rows by key. `df` must have one row per key."""
        if not self.key:
            raise InputError(f"table {self.path} needs a key to be upserted")
        return self._write(df, UPSERT, token)

    def compact(self) -> "Table":
        """Compact all revisions into one to keep reads cheap after many small writes."""
        return self.replace(self.read())

    def merge_appends(self, merge_factor: int) -> "Table":
        """Compact appends in tiers, merging every `merge_factor` revisions of a tier into one.

        Each row is rewritten only a few times, and reads scan few directories after many appends.
        """
        while True:
            latest = _get_active_revisions(self._revisions())[-merge_factor:]
            is_append_only = all(
                revision.kind in (APPEND, MERGE) for revision, _ in latest
            )
            if (
                len(latest) < merge_factor
                or not is_append_only
                or len({n for _, n in latest}) > 1
            ):
                return self
            to_merge = [revision for revision, _ in latest]
            self._write(
                self._load(to_merge).hint("rebalance"), MERGE, str(to_merge[0].number)
            )

    def has(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""
        return any(revision.carries(token) for revision in self._revisions())

    def written_with(self, token: str) -> DataFrame:
        """Return the rows written with this token."""
        return self._load(
            [revision for revision in self._revisions() if revision.carries(token)]
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the write with the token `before`.

        The result is a snapshot: later writes do not change it.
        """
        history = takewhile(
            lambda revision: not revision.carries(before), self._revisions()
        )
        revisions = [revision for revision, _ in _get_active_revisions(history)]
        if revisions and revisions[0].kind == REPLACE:
            base_df = self._load([revisions.pop(0)])
        elif Location(self.spark, f"{self.path}.parquet").exists():
            base_df = self._reader().parquet(f"{self.path}.parquet")
        elif self.schema is not None:
            base_df = create_local_dataframe(self.spark, [], self.schema)
        else:
            base_df = self._load(revisions).limit(0)
        if any(revision.kind == UPSERT for revision in revisions):
            return self._superseded(base_df, revisions)
        return base_df.unionByName(self._load(revisions)) if revisions else base_df

    def _superseded(self, base_df: DataFrame, revisions: list[Revision]) -> DataFrame:
        """Apply upserts. Only the changes are aggregated; the base rows are just anti-joined."""
        key = self.key or self._stored_key()
        changes_df = self._load(revisions, numbered=True)
        latest_df = changes_df.groupBy(*key).agg(
            max_by(struct(*base_df.columns), _REVISION).alias("row")
        )
        return latest_df.select("row.*").unionByName(
            base_df.join(changes_df, key, "left_anti")
        )

    def _stored_key(self) -> list[str]:
        names = Location(self.spark, self.path).names()
        markers = [
            name.removeprefix(_KEY_MARKER)
            for name in names
            if name.startswith(_KEY_MARKER)
        ]
        return markers[0].split(",") if markers else []

    def _revisions(self) -> list[Revision]:
        return self._history.complete()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format)
        return reader if self.schema is None else reader.schema(self.schema)

    def _load(self, revisions: list[Revision], numbered: bool = False) -> DataFrame:
        if not revisions:
            raise InputError(f"table {self.path} has not been written")
        paths = [revision.path for revision in revisions]
        df = self._reader().option("basePath", self.path).load(paths)
        return df if numbered else df.drop(_REVISION)

    def _write(self, df: DataFrame, kind: str, token: str) -> "Table":
        if not self.is_writable:
            raise InputError(f"table {self.path} is read-only")
        if self.schema is None:
            self.schema = df.schema
        if token and kind != MERGE and self.has(token):
            return self
        key_marker = Location(
            self.spark, f"{self.path}/{_KEY_MARKER}{','.join(self.key)}"
        )
        if self.key and not key_marker.exists():
            key_marker.create_file()
        with self._history.new(kind, token) as revision_path:
            df.write.format(self.file_format).save(revision_path)
        return self


def _get_active_revisions(revisions: Iterable[Revision]) -> list[tuple[Revision, int]]:
    """Return revisions not superseded by a later replace or merge, each with its write count."""
    active: list[tuple[Revision, int]] = []
    for revision in revisions:
        n_merged = 0
        if revision.kind == REPLACE:
            active.clear()
        while (
            revision.kind == MERGE
            and active
            and active[-1][0].number >= int(revision.token)
        ):
            n_merged += active.pop()[1]
        active.append((revision, n_merged or 1))
    return active
