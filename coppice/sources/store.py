"""The run store and model registry: tables and an artifact directory under a single root."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from coppice.session import parallel_map
from coppice.sources import schemas
from coppice.sources.folders import Location
from coppice.sources.tables import Table

TABLE_NAMES = (
    "experiments",
    "training_runs",
    "model_versions",
    "alias_events",
    "saved_models",
)


class Store:
    """A store in the directory `root`, which may be new or contain tables as `<name>.parquet`.

    Stores are independent of each other; each has its own version numbering.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.experiments = self.table("experiments", schemas.EXPERIMENTS)
        self.training_runs = self.table(
            "training_runs", schemas.TRAINING_RUNS, "run_id"
        )
        self.model_versions = self.table("model_versions", schemas.MODEL_VERSIONS)
        self.alias_events = self.table("alias_events", schemas.ALIAS_EVENTS)
        self.saved_models = self.table("saved_models", schemas.SAVED_MODELS)
        self.refused_alias_events = self.table(
            "refused_alias_events", schemas.ALIAS_EVENTS
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Store":
        """Open a store, failing if `root` is missing so a mistyped path does not read as empty."""
        Location(spark, root).require()
        return cls(spark, root)

    def table(self, name: str, schema: str | None = None, *key: str) -> Table:
        """Return the table with the given name in this store."""
        return Table(self.spark, f"{self.root}/{name}", schema, key)

    def locate(self, model_path: str) -> str:
        """Return an artifact's full path, valid from any store. Relative paths start at `root`."""
        is_absolute = model_path.startswith("/") or urlsplit(model_path).scheme
        path = model_path if is_absolute else f"{self.root}/{model_path}"
        return Location(self.spark, path).full_path()

    def copy_to(self, root: str, *names: str, borrow: Sequence[str] = ()) -> "Store":
        """Copy the named tables (all by default) to the store at `root` and return that store.

        Tables in `borrow` become read-only views of this store's tables, which avoids copying
        data that a dry run only reads.
        """
        target_store = Store(self.spark, root)
        for name in borrow:
            setattr(target_store, name, getattr(self, name).read_only())
        parallel_map(
            self.spark,
            lambda name: getattr(target_store, name).replace(
                getattr(self, name).read()
            ),
            [name for name in names or TABLE_NAMES if name not in borrow],
        )
        return target_store
