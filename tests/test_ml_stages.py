import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from buycast.functions.labels import is_labelled
from buycast.learning.learners import Logistic
from buycast.ml import FeaturePreprocessor, PurchaseClassifier
from tests import support


def test_reloaded_pipeline_produces_expected_feature_vectors(
    training, awkward_dir, output
):
    Pipeline(stages=[FeaturePreprocessor()]).fit(training).save(output)
    features_df = PipelineModel.load(output).transform(training)
    vectors = support.to_pandas_by_id(
        features_df.select("id", vector_to_array("features").alias("vector"))
    )
    customers = support.load_customers(awkward_dir)
    expected = support.features(customers, customers)
    np.testing.assert_allclose(np.stack(vectors.vector), expected, atol=1e-9)


def test_classifier_supports_mllib_tuning(training):
    classifier = PurchaseClassifier(Logistic())
    grid = ParamGridBuilder().addGrid(
        classifier.learner, [Logistic(c=1e-9), Logistic(c=1.0)]
    )
    f1_evaluator = MulticlassClassificationEvaluator(
        labelCol="purchase", metricName="fMeasureByLabel", metricLabel=1.0
    )
    tuner = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=grid.build(),
        evaluator=f1_evaluator,
        seed=1,
    )
    tuned_model = tuner.fit(training.where(is_labelled()))
    assert (
        tuned_model.validationMetrics[0] == 0 and tuned_model.validationMetrics[1] > 0.7
    )
    assert (
        tuned_model.transform(training)
        .select(training.columns)
        .exceptAll(training)
        .isEmpty()
    )
