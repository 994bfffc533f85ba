"""Model presets, fitting and scoring.

Each model has a fixed, documented preset; every argument can be
overridden. Training uses Spark ML, whose estimators aggregate gradients
or split statistics across executors; only coefficients and trees live on
the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.operators.perceptron import PackedPerceptronClassifier

FEATURES = "features"

CLASSIFIERS = (
    "logistic_regression",
    "decision_tree",
    "random_forest",
    "naive_bayes",
    "linear_svm",
    "mlp_classifier",
)


def logistic_regression(label: str, **kw) -> LogisticRegression:
    """Binomial logistic regression, L2 penalty 0.1 on standardized features."""
    params = dict(regParam=0.1, elasticNetParam=0.0, family="binomial", maxIter=100, threshold=0.5,
                  standardization=True, fitIntercept=True)
    params.update(kw)
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, **params)


def decision_tree(label: str, **kw) -> DecisionTreeClassifier:
    """One gini tree, depth at most 10, 14 bins per feature."""
    params = dict(impurity="gini", maxDepth=10, maxBins=14, minInstancesPerNode=1, minInfoGain=0.0, seed=42)
    params.update(kw)
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=label, **params)


def random_forest(label: str, **kw) -> RandomForestClassifier:
    """Ten bagged gini trees of depth at most 5 with square-root feature subsets."""
    params = dict(numTrees=10, maxDepth=5, maxBins=32, impurity="gini", featureSubsetStrategy="sqrt", seed=42)
    params.update(kw)
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, **params)


def naive_bayes(label: str, **kw) -> NaiveBayes:
    """Multinomial naive Bayes with add-one smoothing (non-negative features)."""
    params = dict(smoothing=1.0, modelType="multinomial")
    params.update(kw)
    return NaiveBayes(featuresCol=FEATURES, labelCol=label, **params)


def linear_svm(label: str, **kw) -> LinearSVC:
    """Hinge-loss classifier, L2 penalty 0.01, 5 iterations, threshold 0."""
    params = dict(maxIter=5, regParam=0.01, standardization=True, fitIntercept=True, threshold=0.0)
    params.update(kw)
    return LinearSVC(featuresCol=FEATURES, labelCol=label, **params)


def mlp_layers(width: int, classes: int) -> list[int]:
    """[w, (w + K) // 2, K]: one hidden layer between input width and class count."""
    return [width, (width + classes) // 2, classes]


def mlp_classifier(label: str, width: int, classes: int = 2, **kw) -> PackedPerceptronClassifier:
    """Sigmoid hidden layer and softmax output, L-BFGS, 100 iterations, seed 123."""
    params = dict(maxIter=100, seed=123, blockSize=128, solver="l-bfgs")
    params.update(kw)
    return PackedPerceptronClassifier(
        featuresCol=FEATURES, labelCol=label, layers=mlp_layers(width, classes), **params
    )


def linear_regression(label: str, **kw) -> LinearRegression:
    """Elastic-net least squares: 10 iterations, penalty 0.3, mix 0.8."""
    params = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True, fitIntercept=True)
    params.update(kw)
    return LinearRegression(featuresCol=FEATURES, labelCol=label, **params)


def classifier(name: str, label: str, width: int, classes: int = 2) -> Estimator:
    """Preset classifier by name (``CLASSIFIERS``)."""
    if name == "mlp_classifier":
        return mlp_classifier(label, width, classes)
    factories = {
        "logistic_regression": logistic_regression,
        "decision_tree": decision_tree,
        "random_forest": random_forest,
        "naive_bayes": naive_bayes,
        "linear_svm": linear_svm,
    }
    if name not in factories:
        raise ValueError(f"unknown classifier {name!r}; choose one of {CLASSIFIERS}")
    return factories[name](label)


def assembler(inputs: list[str]) -> VectorAssembler:
    """Concatenate category vectors and numerics into ``features``."""
    return VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="error")


def fit_pipeline(train: DataFrame, inputs: list[str], estimator: Estimator) -> PipelineModel:
    """Fit feature assembly and one estimator together on training rows."""
    return Pipeline(stages=[assembler(inputs), estimator]).fit(train)


def chain(*parts: Transformer | PipelineModel) -> PipelineModel:
    """One PipelineModel from fitted stages and pipeline models, in order."""
    stages: list[Transformer] = []
    for p in parts:
        stages.extend(p.stages if isinstance(p, PipelineModel) else [p])
    return PipelineModel(stages=stages)


def class_score(column: str, index: int = 1):
    """Element ``index`` of a vector column (for example the class-1 score)."""
    return vector_to_array(F.col(column))[index]


def column_importance(importances: Vector, slots: dict[str, int]) -> dict[str, float]:
    """Importance of each source column: the sum over its feature slots, which follow in the order of ``slots``."""
    values, out, first = importances.toArray(), {}, 0
    for column, n in slots.items():
        out[column] = float(values[first : first + n].sum())
        first += n
    return out

