"""Train and compare MLlib classifiers on preprocessed customer data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from threading import Lock
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from holdfast import defaults
from holdfast.errors import InvalidInputError
from holdfast.operators import evaluation
from holdfast.operators.preprocessing import (
    CODED_FEATURES_COLUMN,
    FEATURES_COLUMN,
    Preprocessor,
    PreprocessorModel,
)
from holdfast.operators.projection import with_pushdown_barrier
from holdfast.operators.splitting import balanced_weight, class_sizes
from holdfast.schema import FEATURES, LABEL, PROBABILITY
from holdfast.session import checkpoint, run_concurrently

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
CLASSIFIERS = {
    LOGISTIC_REGRESSION: LogisticRegressionModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    GRADIENT_BOOSTING: GBTClassificationModel,
}

_WEIGHT = "class_weight"
# Training runs hundreds of short stages, so scheduling overhead would dominate smaller partitions. MLlib samples
# per partition, so the partition count depends only on the data, making a seed reproducible on any cluster.
_MIN_ROWS_PER_TREE_TASK = 10_000
_MIN_ROWS_PER_LINEAR_TASK = 60_000
_MAX_ROWS_PER_TASK = 350_000
# Task size grows first, then the task count rises in multiples of 12, which most core counts divide evenly.
_TASKS_PER_STEP = 12
# At or above this row count, scanning the data takes longer than the startup overhead of each pass.
_MANY_ROWS = 120_000


class MissingClassError(InvalidInputError):
    """Raised when the training data does not contain both churners and non-churners."""


@dataclass(frozen=True)
class Candidate:
    """A model type and its hyperparameters."""

    kind: str
    settings: Mapping[str, float]

    def varied(self, **settings: float) -> "Candidate":
        """Return a copy with the given hyperparameters overridden."""
        return Candidate(self.kind, {**self.settings, **settings})

    def estimator(self, n_rows: int, seed: int) -> Estimator:
        """Build the MLlib estimator for a training set of ``n_rows`` rows."""
        settings = self.settings
        if self.kind == LOGISTIC_REGRESSION:
            # MLlib averages the loss over the rows, whereas C weights the summed loss against the penalty.
            return LogisticRegression(
                labelCol=LABEL,
                weightCol=_WEIGHT,
                regParam=1 / (settings["C"] * n_rows),
                standardization=False,
                maxIter=settings["max_iter"],
                tol=settings["tol"],
            )
        if self.kind == RANDOM_FOREST:
            # Leave cacheNodeIds off: it would cache an id per row and tree at every level and evict the training data.
            return RandomForestClassifier(
                labelCol=LABEL,
                weightCol=_WEIGHT,
                numTrees=settings["n_trees"],
                maxDepth=settings["max_depth"],
                featureSubsetStrategy="sqrt",
                seed=seed,
            )
        if self.kind == GRADIENT_BOOSTING:
            return GBTClassifier(
                labelCol=LABEL,
                maxIter=settings["n_trees"],
                maxDepth=settings["max_depth"],
                stepSize=settings["learning_rate"],
                seed=seed,
            )
        raise InvalidInputError(f"Unknown kind of model: {self.kind}")


# The three models compared in a training run, with their default hyperparameters.
CANDIDATES = {
    LOGISTIC_REGRESSION: Candidate(
        LOGISTIC_REGRESSION, {"C": 1.0, "max_iter": 1000, "tol": 1e-6}
    ),
    RANDOM_FOREST: Candidate(RANDOM_FOREST, {"n_trees": 200, "max_depth": 10}),
    GRADIENT_BOOSTING: Candidate(
        GRADIENT_BOOSTING, {"n_trees": 200, "max_depth": 4, "learning_rate": 0.05}
    ),
}


@dataclass(frozen=True)
class TrainedModel:
    """A classifier and the preprocessor it was trained with, which must be used together."""

    preprocessor: PreprocessorModel
    classifier: Model
    model_id: int | None = None

    @property
    def kind(self) -> str:
        """The classifier's model type."""
        return next(
            kind
            for kind, model_class in CLASSIFIERS.items()
            if isinstance(self.classifier, model_class)
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column that the classifier was fitted on."""
        return _with_vectors(df, self.preprocessor, self.classifier.getFeaturesCol())

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's unrounded churn probability. Supports streaming DataFrames."""
        # Pack the input columns into a struct to avoid name collisions with MLlib's columns.
        struct_column = f"row_{uuid4().hex}"
        feature_columns = [name for name in FEATURES if name in df.columns]
        vectors_df = self.with_vectors(
            df.select(struct("*").alias(struct_column), *feature_columns)
        )
        output_params = {
            self.classifier.predictionCol: "",
            self.classifier.rawPredictionCol: "",
        }
        probability = vector_to_array(col("probability"))[1]
        scored_df = with_pushdown_barrier(
            self.classifier.transform(vectors_df, output_params),
            PROBABILITY,
            probability,
        )
        return scored_df.select(f"{struct_column}.*", PROBABILITY)

    def score_in_any_order(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but may reorder rows: a random forest is faster when similar rows are adjacent."""
        if self.kind == RANDOM_FOREST:
            sort_column = f"profile_{uuid4().hex}"
            keyed_df = df.withColumn(
                sort_column, _input_sort_key(df, self.preprocessor)
            )
            df = keyed_df.sortWithinPartitions(sort_column).drop(sort_column)
        return self.score(df)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled, weighted rows and the preprocessor fitted on exactly those rows."""

    preprocessor: PreprocessorModel
    rows: DataFrame
    n_rows: int
    _stored: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _storing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def prepare(cls, df: DataFrame, derive_features: bool = True) -> "TrainingSet":
        """Fit the preprocessor on ``df``, repartition the rows for training and add class weights."""
        class_counts = class_sizes(df)
        if len(class_counts) < 2:
            raise MissingClassError(
                f"Training needs churners and non-churners, but the class sizes are {class_counts}."
            )
        n_rows = sum(class_counts.values())
        preprocessor = Preprocessor(FEATURES, derive_features).fit(df)
        # MLlib samples by row position, so partition and sort by content to make training reproducible.
        hashed_df = df.select(*FEATURES, LABEL, xxhash64(struct("*")).alias("row_hash"))
        n_partitions = _n_tasks(n_rows, _MIN_ROWS_PER_TREE_TASK)
        partitioned_df = hashed_df.repartition(n_partitions, "row_hash")
        sort_columns = ["row_hash"]
        if n_rows >= _MANY_ROWS:
            # Similar rows visit the same tree nodes, so sorting them together improves CPU cache locality.
            partitioned_df = partitioned_df.withColumn(
                "profile", _input_sort_key(partitioned_df, preprocessor)
            )
            sort_columns = ["profile", *sort_columns]
        partitioned_df = partitioned_df.sortWithinPartitions(*sort_columns)
        return cls(
            preprocessor,
            partitioned_df.withColumn(_WEIGHT, balanced_weight(class_counts)),
            n_rows,
        )

    def vectors(self, kind: str) -> DataFrame:
        """Return the labels, weights and feature vectors for a model type, checkpointed once for all candidates."""
        vector_column = self._vector_column(kind)
        with self._storing:
            if vector_column not in self._stored:
                vectors_df = _with_vectors(self.rows, self.preprocessor, vector_column)
                self._stored[vector_column] = checkpoint(
                    vectors_df.select(LABEL, _WEIGHT, vector_column)
                )
            return self._stored[vector_column]

    def fit(self, candidate: Candidate, seed: int = defaults.SEED) -> TrainedModel:
        """Fit one candidate on all rows."""
        estimator = candidate.estimator(self.n_rows, seed).setFeaturesCol(
            self._vector_column(candidate.kind)
        )
        vectors_df = self.vectors(candidate.kind)
        if candidate.kind == LOGISTIC_REGRESSION:
            vectors_df = vectors_df.coalesce(
                _n_tasks(self.n_rows, _MIN_ROWS_PER_LINEAR_TASK)
            )
        return TrainedModel(self.preprocessor, estimator.fit(vectors_df))

    def fit_all(
        self, candidates: Sequence[Candidate], seed: int = defaults.SEED
    ) -> list[TrainedModel]:
        """Fit the candidates concurrently."""
        fit_tasks = (partial(self.fit, candidate, seed) for candidate in candidates)
        return run_concurrently(self.rows.sparkSession, *fit_tasks)

    def _vector_column(self, kind: str) -> str:
        # Boosting scans every vector slot of every row at each tree level, so large datasets need the compact vector.
        # With that vector, a split can separate several categories at once, which risks overfitting small datasets.
        return (
            CODED_FEATURES_COLUMN
            if kind == GRADIENT_BOOSTING and self.n_rows >= _MANY_ROWS
            else FEATURES_COLUMN
        )


def rank_models(models: Sequence[TrainedModel], holdout_df: DataFrame) -> DataFrame:
    """Build each model's score ranking on the same holdout set, keyed by the model's index ``model_no``."""

    def compute_outcomes(model_no: int) -> DataFrame:
        scored_df = (
            models[model_no]
            .score_in_any_order(holdout_df)
            .withColumn("model_no", lit(model_no))
        )
        return checkpoint(evaluation.outcomes(scored_df, "model_no"))

    # Run a separate job per model so a large forest is not serialised into the other models' tasks.
    outcome_dfs = run_concurrently(
        holdout_df.sparkSession,
        *(partial(compute_outcomes, model_no) for model_no in range(len(models))),
    )
    return evaluation.build_score_ranking(
        reduce(DataFrame.unionByName, outcome_dfs), ["model_no"]
    )


def logistic_objective(model: TrainedModel, n_rows: int) -> float:
    """Return the final objective of a freshly fitted model: the summed weighted log loss plus the penalty."""
    return model.classifier.summary.objectiveHistory[-1] * n_rows


def boosting_losses(model: TrainedModel, vectors_df: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting iteration in a single pass."""
    # MLlib reports the binomial deviance, which is twice the log loss.
    return [
        deviance / 2 for deviance in model.classifier.evaluateEachIteration(vectors_df)
    ]


def _input_sort_key(df: DataFrame, preprocessor: PreprocessorModel) -> Column:
    """Build a sort key from the model inputs: categorical features by descending cardinality, then numeric ones."""
    inputs = preprocessor.inputs(df)
    encoders = sorted(
        preprocessor.encoders, key=lambda encoder: -len(encoder.categories)
    )
    return struct(
        *(
            inputs[transformer.feature]
            for transformer in (*encoders, *preprocessor.scalers)
        )
    )


def _with_vectors(
    df: DataFrame, preprocessor: PreprocessorModel, vector_column: str
) -> DataFrame:
    return (
        preprocessor.to_coded_vectors(df)
        if vector_column == CODED_FEATURES_COLUMN
        else preprocessor.transform(df)
    )


def _n_tasks(n_rows: int, min_rows_per_task: int) -> int:
    n_steps = math.ceil(n_rows / (_TASKS_PER_STEP * _MAX_ROWS_PER_TASK))
    return min(n_rows // min_rows_per_task + 1, n_steps * _TASKS_PER_STEP)
