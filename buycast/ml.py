"""``pyspark.ml`` stages, for use inside ``Pipeline`` and ``CrossValidator``.

The searches in ``buycast.tuning`` are much faster than ``CrossValidator``, which trains one
candidate at a time; these stages are for combining the library with other MLlib stages.
"""

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from buycast.functions.sql_text import quoted
from buycast.learning.fitting import train
from buycast.learning.learners import Learner
from buycast.learning.scoring import ModelSet
from buycast.operators.encoding import index_column_name
from buycast.operators.preparation import (
    CUSTOMER_FEATURES,
    FeatureSpec,
    FeatureState,
    fit_feature_state,
)
from buycast.operators.roc import MODEL_SCORE


def with_feature_vector(prepared_df: DataFrame, state: FeatureState) -> DataFrame:
    """Add ``features``, an MLlib vector in the order of ``state.feature_names``."""
    input_cols = list(state.spec.dense_names)
    temp_cols = []
    for name, known_levels in state.levels.items():
        if not known_levels:
            continue
        # Null and unseen levels map to an extra last category, which the encoder drops. Declaring
        # the category count in the metadata lets the encoder fit without scanning the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(known_levels) + 1}}
        category_col = f"_{name}_category"
        vector_col = f"_{name}_vector"
        level_index = coalesce(index_column_name(name), lit(len(known_levels)))
        prepared_df = prepared_df.select(
            "*", level_index.alias(category_col, metadata=metadata)
        )
        encoder = OneHotEncoder(inputCol=category_col, outputCol=vector_col)
        prepared_df = encoder.fit(prepared_df).transform(prepared_df)
        input_cols.append(vector_col)
        temp_cols += [category_col, vector_col]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(prepared_df).drop(*temp_cols)


class _FittedModelBase(Model, DefaultParamsReadable, DefaultParamsWritable):
    document = Param(Params._dummy(), "document", "everything that was fitted, as JSON")

    def __init__(self, document: dict | None = None):
        super().__init__()
        self._set(document=json.dumps(document))

    def _document(self) -> dict:
        return json.loads(self.getOrDefault(self.document))


class FeaturePreprocessorModel(_FittedModelBase):
    """Preprocesses raw rows and adds the ``features`` vector column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = FeatureState.from_document(self._document())
        return with_feature_vector(state.apply(dataset), state)


class FeaturePreprocessor(Estimator):
    """Fits imputation values, scaling parameters and categorical levels on raw rows."""

    spec = Param(Params._dummy(), "spec", "which columns get which treatment")

    def __init__(self, spec: FeatureSpec = CUSTOMER_FEATURES):
        super().__init__()
        self._set(spec=spec)

    def _fit(self, dataset: DataFrame) -> FeaturePreprocessorModel:
        state = fit_feature_state(dataset, self.getOrDefault(self.spec))
        return FeaturePreprocessorModel(state.listed().to_document())


class PurchaseModel(_FittedModelBase):
    """Scores raw rows, adding ``rawPrediction`` (ranking margin or probability) and ``prediction``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_df = dataset.withColumn("_raw", struct(*map(quoted, dataset.columns)))
        scored_df = ModelSet.from_document(self._document()).score(raw_df, ["_raw"])
        return scored_df.select(
            "_raw.*",
            col(MODEL_SCORE).alias("rawPrediction"),
            col("prediction").cast("double"),
        )


class PurchaseClassifier(Estimator):
    """Preprocesses raw rows and trains any learner; tune by varying ``learner`` in a parameter grid."""

    learner = Param(Params._dummy(), "learner", "the learner with its settings")
    spec = Param(Params._dummy(), "spec", "which columns get which treatment")

    def __init__(self, learner: Learner, spec: FeatureSpec = CUSTOMER_FEATURES):
        super().__init__()
        self._set(learner=learner, spec=spec)

    def _fit(self, dataset: DataFrame) -> PurchaseModel:
        state = fit_feature_state(dataset, self.getOrDefault(self.spec))
        model_set = train(
            dataset, {"model": self.getOrDefault(self.learner)}, state.listed()
        )
        return PurchaseModel(model_set.to_document())
