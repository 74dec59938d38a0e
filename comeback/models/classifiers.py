"""Repurchase classifiers, implemented as MLlib pipelines over feature rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.operators.encoding import MAX_CATEGORIES
from comeback.operators.features import FEATURES
from comeback.operators.splits import SEED
from comeback.sources import folders
from comeback.sources.workspace import checkpoint

# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30

# Class i is always label i. Indexing by frequency would invert the probability whenever buyers are
# the majority, and lose a class when only one label occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}


def predicted_label(probability_col: str = "probability") -> Column:
    """Return 1 where the purchase probability exceeds 0.5, else 0."""
    return (F.col(probability_col) > 0.5).cast("int")


class Classifier:
    """A trained classifier together with its fitted feature encoders."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        self.features = tuple(pipeline.stages[0].getInputCols())
        self.ensemble = pipeline.stages[-1]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the encoded feature vector that the ensemble takes as input."""
        return PipelineModel(self.pipeline.stages[:-1]).transform(rows)

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's probability of label 1. Requires the feature columns but no label."""
        if self.ensemble.hasParam("probabilityCol"):
            probability = vector_to_array(F.col(self.ensemble.getProbabilityCol()))[1]
        else:
            probability = F.col(self.ensemble.getPredictionCol())
        return self.pipeline.transform(rows).select(
            *rows.columns, probability.alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance, as its share of the total impurity reduction."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def summary(self) -> str:
        """Return a one-line summary of the model type, size and features, most important first."""
        ranked = sorted(self.importances().items(), key=lambda item: -item[1])
        importance_text = ", ".join(
            f"{name} {importance:.0%}" for name, importance in ranked
        )
        return (
            f"{type(self.ensemble).__name__}: {len(self.ensemble.treeWeights)} trees, "
            f"{self.ensemble.totalNumNodes} nodes, {len(self.features)} features, led by {importance_text}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a new version under ``path``, keeping earlier versions."""
        version_path = folders.next_version(spark, path, "model").path
        self.pipeline.save(version_path)
        folders.mark_committed(spark, version_path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a committed classifier version."""
        return bool(folders.list_committed_versions(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest committed classifier version under ``path``."""
        versions = folders.list_committed_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no classifier has been saved under {path}")
        return cls(PipelineModel.load(versions[-1].path))


class EncodedTrainingData(NamedTuple):
    """Encoded training rows and the fitted encoder stages that produced them."""

    encoders: list[Transformer]
    rows: DataFrame


@dataclass(frozen=True)
class Learner(ABC):
    """The features and hyperparameters of an untrained tree ensemble."""

    features: Sequence[str] = FEATURES
    trees: int = 10
    max_depth: int = 5
    seed: int = SEED

    def __post_init__(self):
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError(
                f"expected at least one feature and none twice, got {self.features}"
            )
        if self.trees < 1:
            raise ValueError(f"there must be at least one tree, got {self.trees}")
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"the depth must lie within 1..{MAX_DEPTH}, got {self.max_depth}"
            )

    @abstractmethod
    def _stages(self, vector_col: str) -> list[Estimator]:
        """Return the pipeline stages from the assembled ``vector_col`` to the prediction."""

    def _examples(self, rows: DataFrame) -> DataFrame:
        """Preprocess the labelled rows before encoding. A no-op by default."""
        return rows

    def fit(self, rows: DataFrame) -> Classifier:
        """Train on ``rows`` to predict ``label``. Checkpoint them, as they may be read repeatedly."""
        return self.grow(self.prepare(rows))

    def prepare(self, rows: DataFrame) -> EncodedTrainingData:
        """Fit and apply the encoders. Learners differing only in tree settings can share the result."""
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        train_df = self._examples(rows.select(*self.features, label))
        if train_df.isEmpty():
            raise ValueError("there are no training rows; check the snapshot months")
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="_vector")
        encoder = Pipeline(stages=[assembler, *self._stages("_vector")[:-1]]).fit(
            train_df
        )
        return EncodedTrainingData(encoder.stages, encoder.transform(train_df))

    def grow(self, train_data: EncodedTrainingData) -> Classifier:
        """Fit the tree ensemble on encoded training data."""
        ensemble = self._stages("_vector")[-1].setParams(
            maxDepth=self.max_depth, seed=self.seed
        )
        if ensemble.hasParam("probabilityCol"):
            # MLlib skips output columns whose name is empty.
            ensemble.setProbabilityCol("_chances").setRawPredictionCol(
                ""
            ).setPredictionCol("")
        return Classifier(
            PipelineModel([*train_data.encoders, ensemble.fit(train_data.rows)])
        )


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees on min-max scaled features; low-cardinality ones are categorical."""

    step: float = 0.1

    def _examples(self, rows: DataFrame) -> DataFrame:
        # Boosting scans its input once per level of every tree. Inactive customers repeat the same
        # row across snapshots, so collapse duplicates into one equivalent weighted row.
        return checkpoint(
            rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
        )

    def _stages(self, vector_col: str) -> list[Estimator]:
        return [
            MinMaxScaler(inputCol=vector_col, outputCol="_scaled"),
            VectorIndexer(
                inputCol="_scaled",
                outputCol="_indexed",
                maxCategories=MAX_CATEGORIES,
                handleInvalid="keep",
            ),
            GBTClassifier(
                featuresCol="_indexed",
                weightCol="_copies",
                maxIter=self.trees,
                stepSize=self.step,
            ),
        ]


@dataclass(frozen=True)
class RandomForest(Learner):
    """A random forest on the unscaled features."""

    def _stages(self, vector_col: str) -> list[Estimator]:
        return [RandomForestClassifier(featuresCol=vector_col, numTrees=self.trees)]


@dataclass(frozen=True)
class UnprunedForest(Learner):
    """A random forest that keeps every split, so that even its shallowest trees rank customers.

    MLlib's classifier merges sibling leaves that predict the same class. Buyers are the minority
    class, so a shallow tree can collapse to one leaf. Regression trees on the 0/1 label choose the
    same splits, as its variance is half its Gini impurity, and each leaf predicts its positive rate.
    """

    def _stages(self, vector_col: str) -> list[Estimator]:
        forest = RandomForestRegressor(featuresCol=vector_col, predictionCol="_chance")
        subset_strategy = "sqrt" if self.trees > 1 else "all"
        return [
            forest.setParams(numTrees=self.trees, featureSubsetStrategy=subset_strategy)
        ]
