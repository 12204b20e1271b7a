"""Classification task definitions: column roles, class names and candidate hyperparameters."""

from dataclasses import asdict, dataclass

SEED = 42
TEST_FRACTION = 0.2

PRODUCTION = "production"
STAGING = "staging"

BALANCED = "balanced"
BALANCED_SUBSAMPLE = "balanced_subsample"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. If `max_depth` is None, trees grow until leaves are pure."""

    n_estimators: int
    max_depth: int | None
    min_samples_split: int = 2
    class_weight: str | None = None

    def __post_init__(self) -> None:
        if self.class_weight not in (None, BALANCED, BALANCED_SUBSAMPLE):
            raise ValueError(f"unknown class weighting {self.class_weight!r}")
        if self.n_estimators < 1 or self.min_samples_split < 2:
            raise ValueError(
                "a forest needs at least one tree, and two rows to split a node"
            )
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("a depth limit must be at least 1")

    @property
    def run_name(self) -> str:
        return f"n{self.n_estimators}_d{self.max_depth}"

    @property
    def params(self) -> dict[str, str]:
        """The hyperparameters as strings, for logging with a run."""
        return {name: str(value) for name, value in asdict(self).items()}


@dataclass(frozen=True)
class CsvColumn:
    """A column's name and data type, plus its CSV header if that differs from the name."""

    name: str
    type: str
    header: str | None = None

    @property
    def heading(self) -> str:
        return self.name if self.header is None else self.header


@dataclass(frozen=True)
class DerivedFeature:
    """A feature the model computes from a SQL expression, replacing a numeric source column."""

    name: str
    source: str
    sql: str


@dataclass(frozen=True)
class Task:
    """A classification task. Labels are zero-based indices into `class_names`.

    If `imputes` is set, missing numeric values are imputed with training medians; otherwise rows
    with missing numeric values are dropped. `has_copies` means the input may contain duplicate
    rows with the same key.
    """

    name: str
    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    class_names: tuple[str, ...] = ()
    imputes: bool = False
    has_copies: bool = False
    derivations: tuple[DerivedFeature, ...] = ()
    candidates: tuple[ForestParams, ...] = ()
    experiment: str = ""
    model_name: str = ""
    csv_prefix: str = ""
    csv_columns: tuple[CsvColumn, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def model_numbers(self) -> tuple[str, ...]:
        """The model's numeric feature names, with derived features replacing their sources."""
        derived_by_source = {
            feature.source: feature.name for feature in self.derivations
        }
        return tuple(derived_by_source.get(name, name) for name in self.numeric)

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    def candidate(self, run_name: str) -> ForestParams:
        """Return the candidate hyperparameters for a run name, such as `n50_d5`."""
        return {candidate.run_name: candidate for candidate in self.candidates}[
            run_name
        ]

    def address(self, alias: str = PRODUCTION) -> str:
        """Return the URI of the task's registered model for the given alias."""
        return f"models:/{self.model_name}@{alias}"


FRAUD = Task(
    name="fraud",
    key="txn_id",
    label="is_fraud",
    numeric=("amount", "hour", "transaction_count_1h", "distance_from_home_km", "age"),
    categorical=("merchant_category", "card_type", "country"),
    # Class display names for reports: normal, fraud.
    class_names=("정상(0)", "사기(1)"),
    imputes=True,
    has_copies=True,
    # Candidate hyperparameters: n_estimators, max_depth, min_samples_split, class_weight.
    candidates=(
        ForestParams(100, None, 2, BALANCED),
        ForestParams(200, 10, 5, BALANCED),
        ForestParams(50, 5, 10, None),
        ForestParams(300, 20, 2, BALANCED_SUBSAMPLE),
        ForestParams(150, 8, 4, BALANCED),
    ),
    experiment="fraud_detection",
    model_name="fraud_classifier",
    csv_prefix="transactions/",
    csv_columns=(
        CsvColumn("amount", "double"),
        CsvColumn("hour", "int"),
        CsvColumn("transaction_count_1h", "double"),
        CsvColumn("distance_from_home_km", "double"),
        CsvColumn("age", "double"),
        CsvColumn("merchant_category", "string"),
        CsvColumn("card_type", "string"),
        CsvColumn("country", "string"),
        CsvColumn("is_fraud", "int"),
    ),
)

NIGHT_AND_LOG_DISTANCE = (
    DerivedFeature(
        "is_night",
        "hour",
        "CASE WHEN hour BETWEEN 0 AND 5 THEN 1 WHEN hour BETWEEN 6 AND 23 THEN 0 END",
    ),
    DerivedFeature(
        "log_distance",
        "distance_from_home_km",
        "CASE WHEN distance_from_home_km >= 0 AND distance_from_home_km < double('infinity')"
        " THEN log1p(distance_from_home_km) END",
    ),
)

# Candidate hyperparameters for numeric datasets: n_estimators, max_depth.
SHALLOW_FORESTS = (
    ForestParams(50, 2),
    ForestParams(100, 3),
    ForestParams(200, 5),
    ForestParams(300, 4),
)

FLOWER = Task(
    name="flower",
    key="sample_id",
    label="target",
    numeric=("sepal_length", "sepal_width", "petal_length", "petal_width"),
    categorical=(),
    # Species names, in label order.
    class_names=("setosa", "versicolor", "virginica"),
    imputes=False,
    has_copies=False,
    candidates=SHALLOW_FORESTS,
    experiment="iris_classification",
    model_name="iris_classifier",
    csv_prefix="flowers/",
    csv_columns=(
        CsvColumn("sepal_length", "double", "sepal length (cm)"),
        CsvColumn("sepal_width", "double", "sepal width (cm)"),
        CsvColumn("petal_length", "double", "petal length (cm)"),
        CsvColumn("petal_width", "double", "petal width (cm)"),
        CsvColumn("target", "int"),
    ),
)

TASKS = {task.name: task for task in (FRAUD, FLOWER)}
