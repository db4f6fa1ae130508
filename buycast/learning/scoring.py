"""Score batch and streaming DataFrames, and save fitted models with their feature state.

Scoring is a projection. Small sets of linear models are inlined as SQL expressions; otherwise
a single Arrow UDF scores each batch with all models at once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
)

from buycast.functions.labels import VOTE_COLUMNS, predicted_class, sigmoid
from buycast.functions.sql_text import array_sql, literal
from buycast.learning.layout import FeatureLayout, arrow_to_matrix, value_columns
from buycast.learning.models import (
    LinearModel,
    Model,
    TreeModel,
    from_document,
    to_document,
)
from buycast.operators.encoding import select_with_unique_names
from buycast.operators.frames import create_small_df
from buycast.operators.preparation import FeatureState
from buycast.operators.roc import MODEL_SCORE
from buycast.operators.score_lists import POSITION
from buycast.operators.voting import vote_across_columns
from buycast.session import ship_package
from buycast.sources.saved_features import read_level_table, save_level_tables
from buycast.sources.storage import read_document, write_document

SCORES = "scores"
_OUTPUT_COLUMNS = (
    f"{MODEL_SCORE} double, margin double, probability double, prediction int"
)
# Above this total weight count, inlining linear models would make the generated code too large.
_MAX_INLINED_WEIGHTS = 1000


def with_scores_by_group(
    prepared_df: DataFrame,
    state: FeatureState,
    group_col: Column,
    score_fn: Callable[[int, np.ndarray], Sequence[np.ndarray]],
    n_scores: int,
) -> DataFrame:
    """Add a ``scores`` array column of ``n_scores`` results from ``score_fn(group, values)``."""
    ship_package(prepared_df.sparkSession)

    @arrow_udf("array<double>")
    def scores(groups: pa.Array, features: pa.Array) -> pa.Array:
        groups = groups.to_numpy()
        values = arrow_to_matrix(features.flatten())
        result = np.empty((len(groups), n_scores))
        for key in np.unique(groups).tolist():
            rows = np.flatnonzero(groups == key)
            result[rows] = np.column_stack(score_fn(key, values.take(rows, axis=1)))
        offsets = np.arange(len(groups) + 1, dtype=np.int32) * n_scores
        return pa.ListArray.from_arrays(offsets, result.ravel())

    features = expr(f"struct({', '.join(value_columns(state))})")
    # asNondeterministic stops Spark from copying the UDF into filters and scoring each row twice.
    return prepared_df.withColumn(
        SCORES, scores.asNondeterministic()(group_col, features)
    )


def with_scores(
    prepared_df: DataFrame, state: FeatureState, models: Sequence[Model]
) -> DataFrame:
    """Add a ``scores`` array column with one element per model."""
    layout = FeatureLayout.of(state)
    within_inline_limit = len(models) * layout.n_features <= _MAX_INLINED_WEIGHTS
    if within_inline_limit and all(isinstance(model, LinearModel) for model in models):
        margins = array(*(_margin_expr(model, state) for model in models))
        return prepared_df.withColumn(SCORES, margins.cast("array<double>"))
    return with_scores_by_group(
        prepared_df,
        state,
        lit(0),
        lambda _, values: [model.score(values, layout) for model in models],
        len(models),
    )


def _margin_expr(model: LinearModel, state: FeatureState) -> Column:
    layout = FeatureLayout.of(state)
    columns = value_columns(state)
    terms = [
        *(f"{literal(model.weights[i])} * {columns[i]}" for i in range(layout.n_dense)),
        *(
            f"{array_sql([0.0, *model.weights[span]])}[{columns[i]} + 1]"
            for i, span in layout.level_features().items()
        ),
        literal(model.intercept),
    ]
    return expr(" + ".join(terms))


def decision_threshold(model: Model) -> float:
    """Return the score above which the model predicts 1."""
    return 0.5 if isinstance(model, TreeModel) else 0.0


def prediction_columns(model: Model, score: Column) -> dict[str, Column]:
    """Derive the output columns from a score. Margin and probability are null if unsupported."""
    null_col = lit(None).cast("double")
    if isinstance(model, TreeModel):
        margin, probability = null_col, score
    else:
        margin = score
        probability = sigmoid(score) if model.kind == "logistic" else null_col
    return {
        MODEL_SCORE: score,
        "margin": margin,
        "probability": probability,
        "prediction": coalesce(predicted_class(probability), (margin > 0).cast("int")),
    }


@dataclass(frozen=True)
class ModelSet:
    """Named models and the feature state they were trained on, for scoring raw rows."""

    state: FeatureState
    models: Mapping[str, Model]

    def only(self, names: Sequence[str]) -> Self:
        """Return a model set containing only the named models, in the given order."""
        if unknown := [name for name in names if name not in self.models]:
            raise ValueError(
                f"no models named {unknown}; there are {list(self.models)}"
            )
        return replace(self, models={name: self.models[name] for name in names})

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``model`` and the ``prediction_columns`` per customer and model."""
        structs = [
            struct(
                lit(name), *prediction_columns(model, col(SCORES)[position]).values()
            )
            for position, (name, model) in enumerate(self.models.items())
        ]
        model_outputs = array(*structs).cast(
            f"array<struct<model string, {_OUTPUT_COLUMNS}>>"
        )
        return self._scored(df).select(*keep_cols, inline(model_outputs))

    def score_lists(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` plus ``model_score`` and ``prediction`` arrays per customer."""
        predictions = array(*self._predictions()).cast("array<int>").alias("prediction")
        return self._scored(df).select(
            *keep_cols, col(SCORES).alias(MODEL_SCORE), predictions
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return each ``model`` with its ``position`` in the arrays from ``score_lists``."""
        return create_small_df(
            spark, enumerate(self.models), f"{POSITION} int, model string"
        )

    def vote(self, df: DataFrame) -> DataFrame:
        """Return the prepared rows with ``n_models``, ``n_yes`` and both vote columns."""
        return vote_across_columns(self._scored(df), self._predictions())

    def prediction_table(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, a 0/1 column named after each model and both votes per customer."""
        predictions = self._predictions()
        return select_with_unique_names(
            vote_across_columns(self._scored(df), predictions),
            names=[*keep_cols, *self.models, *VOTE_COLUMNS],
            columns=[*keep_cols, *predictions, *VOTE_COLUMNS],
        )

    def to_document(self) -> dict:
        """Serialise the model set to a JSON-compatible dict."""
        models = {name: to_document(model) for name, model in self.models.items()}
        return {"features": self.state.to_document(), "models": models}

    @classmethod
    def from_document(cls, document: dict, open_table: Callable | None = None) -> Self:
        """Deserialise the output of ``to_document``; see ``FeatureState.from_document``."""
        models = {
            name: from_document(model) for name, model in document["models"].items()
        }
        return cls(FeatureState.from_document(document["features"], open_table), models)

    def save(self, spark: SparkSession, path: str) -> Self:
        """Write the model set to ``path/models`` and return it reloaded from there."""
        save_level_tables(self.state, path)
        write_document(spark, self.to_document(), path, "models")
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model set that ``save`` wrote to ``path``."""
        document = read_document(spark, path, "models")
        return cls.from_document(document, partial(read_level_table, spark, path))

    def _scored(self, df: DataFrame) -> DataFrame:
        return with_scores(self.state.apply(df), self.state, list(self.models.values()))

    def _predictions(self) -> list[Column]:
        return [
            prediction_columns(model, col(SCORES)[position])["prediction"]
            for position, model in enumerate(self.models.values())
        ]
