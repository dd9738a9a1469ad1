"""Model bundles: a fitted model packaged with its name, feature order and optional scaler.

A bundle is saved as a single-row table of ``model_name``, ``intercept`` and ``features``, which fully describes a
logistic model. A tree model has no intercept or weights, and stores its trees in a subdirectory that table readers
ignore. Overwriting the table also deletes the previous trees, so artifacts from two bundles are never mixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.text import quoted
from ledgerwatch.models.scaling import ScalingParams
from ledgerwatch.models.trees.voting import BoostedTreesScorer, ForestScorer
from ledgerwatch.schemas import MODEL_BUNDLE_SCHEMA, to_ddl
from ledgerwatch.session import create_small_table
from ledgerwatch.sources.storage import exists, glob_paths, put_marker, write_table

# Models read their features from this struct column of doubles, which leaves a row's raw fields untouched.
INPUTS_COLUMN = "model_inputs"
LIVE_MODEL = "live"

_TREES_FOLDER = "_trees"
_RELEASE_MARKER = "_released"


def build_input_expressions(df: DataFrame, feature_names: Sequence[str]) -> list[str]:
    """Build one SQL expression per feature, in order. Features that are null or missing from ``df`` default to 0."""
    available = set(df.schema[INPUTS_COLUMN].dataType.names)
    return [
        f"coalesce({INPUTS_COLUMN}.{quoted(name)}, 0D)" if name in available else "0D"
        for name in feature_names
    ]


@dataclass(frozen=True)
class Term:
    """A logistic model feature, with its weight and the scaling applied before weighting."""

    feature: str
    weight: float
    scaling: ScalingParams = ScalingParams()


@dataclass(frozen=True)
class LogisticBundle:
    """A logistic model evaluated as a single SQL expression, without MLlib or Python on the executors."""

    name: str
    intercept: float
    terms: Sequence[Term]

    @property
    def features(self) -> list[str]:
        """The feature names in model order."""
        return [term.feature for term in self.terms]

    @property
    def has_scaler(self) -> bool:
        """Whether any feature is standardized."""
        return any(term.scaling != ScalingParams() for term in self.terms)

    def scaled_inputs(self, df: DataFrame) -> list[str]:
        """Return SQL expressions for the standardized features in model order."""
        inputs = build_input_expressions(df, self.features)
        return [
            term.scaling.sql(expr)
            for term, expr in zip(self.terms, inputs, strict=True)
        ]

    def contributions(self, df: DataFrame) -> list[str]:
        """Return a SQL expression for each feature's contribution to the log-odds."""
        return [
            f"{term.weight!r}D * {expr}"
            for term, expr in zip(self.terms, self.scaled_inputs(df), strict=True)
        ]

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud probability column to a batch or streaming DataFrame."""
        log_odds = " + ".join([f"{self.intercept!r}D", *self.contributions(df)])
        return df.withColumn(output_col, F.expr(f"1 / (1 + exp(-({log_odds})))"))

    def renamed(self, name_mapping: Mapping[str, str]) -> LogisticBundle:
        """Return a copy with features renamed according to ``name_mapping``."""
        return replace(
            self,
            terms=[
                replace(term, feature=name_mapping[term.feature]) for term in self.terms
            ],
        )

    def coefficients(self) -> list[tuple[str, float | None, float | None, float]]:
        """Return ``(feature, mean, scale, weight)`` for each term, followed by the intercept."""
        terms = [
            (term.feature, term.scaling.mean, term.scaling.scale, term.weight)
            for term in self.terms
        ]
        return [*terms, ("intercept", None, None, self.intercept)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle to ``path``, overwriting any existing bundle."""
        features = [
            {
                "name": term.feature,
                "weight": term.weight,
                "mean": term.scaling.mean,
                "scale": term.scaling.scale,
            }
            for term in self.terms
        ]
        write_table(
            create_small_table(
                spark, [(self.name, self.intercept, features)], MODEL_BUNDLE_SCHEMA
            ),
            path,
        )


@dataclass(frozen=True)
class TreeBundle:
    """An MLlib tree ensemble over unscaled features, with a vectorized scorer in ``votes``."""

    name: str
    features: Sequence[str]
    model: PipelineModel
    votes: ForestScorer | BoostedTreesScorer
    has_scaler = False

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud probability column to a batch or streaming DataFrame."""
        inputs = F.expr(
            f"array({', '.join(build_input_expressions(df, self.features))})"
        )
        return df.withColumn(output_col, self.votes.probability(inputs))

    def renamed(self, name_mapping: Mapping[str, str]) -> TreeBundle:
        """Return a copy with features renamed according to ``name_mapping``."""
        return replace(self, features=[name_mapping[name] for name in self.features])

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return impurity-based feature importances, normalized to sum to 1."""
        importances = self.model.stages[-1].featureImportances.toArray().tolist()
        rows = zip(self.features, importances, strict=True)
        return create_small_table(
            spark, rows, {"feature": "string", "importance": "double"}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle to ``path``, overwriting any existing bundle."""
        features = [{"name": name} for name in self.features]
        write_table(
            create_small_table(
                spark, [(self.name, None, features)], MODEL_BUNDLE_SCHEMA
            ),
            path,
        )
        self.model.save(f"{path}/{_TREES_FOLDER}")


Bundle = LogisticBundle | TreeBundle


def deploy_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Deploy ``bundle`` as a new version under ``path``. The previous one stays active until the write completes."""
    version_dir = f"{path}/version={_get_latest_deployed_version(spark, path) + 1}"
    bundle.save(spark, version_dir)
    put_marker(spark, f"{version_dir}/{_RELEASE_MARKER}")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a bundle written by ``save`` or ``deploy_bundle``. No state from the training session is required."""
    if version := _get_latest_deployed_version(spark, path):
        path = f"{path}/version={version}"
    if not exists(spark, path) or exists(spark, f"{path}/version=*"):
        raise FileNotFoundError(f"No model is saved at {path}; train one first.")
    row = spark.read.schema(to_ddl(MODEL_BUNDLE_SCHEMA)).parquet(path).first()
    if row.intercept is not None:
        return _logistic_bundle_from_row(row)
    feature_names = [feature.name for feature in row.features]
    model = PipelineModel.load(f"{path}/{_TREES_FOLDER}")
    (stage_dir,) = glob_paths(spark, f"{path}/{_TREES_FOLDER}/stages/0_*")
    if isinstance(model.stages[-1], RandomForestClassificationModel):
        return TreeBundle(
            row.model_name, feature_names, model, ForestScorer.read(spark, stage_dir)
        )
    return TreeBundle(
        row.model_name,
        feature_names,
        model,
        BoostedTreesScorer.read(spark, stage_dir, model.stages[-1].treeWeights),
    )


def get_bundle_by_name(registry: DataFrame, name: str = LIVE_MODEL) -> LogisticBundle:
    """Look up a model by name in a table of logistic bundles."""
    row = registry.filter(F.col("model_name") == name).first()
    if row is None:
        raise LookupError(f"There is no model bundle called {name!r}.")
    return _logistic_bundle_from_row(row)


def _get_latest_deployed_version(spark: SparkSession, path: str) -> int:
    """Return the latest deployed version number (starting at 1), or 0 if nothing has been deployed."""
    markers = glob_paths(spark, f"{path}/version=*/{_RELEASE_MARKER}")
    return max(
        (int(marker.split("/")[-2].partition("=")[2]) for marker in markers), default=0
    )


def _logistic_bundle_from_row(row: Row) -> LogisticBundle:
    terms = [
        Term(entry.name, entry.weight, ScalingParams(entry.mean, entry.scale))
        for entry in row.features
    ]
    return LogisticBundle(row.model_name, row.intercept, terms)
