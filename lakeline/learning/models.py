"""Linear models over numeric and categorical features, with a holdout split for evaluation.

Inputs have the columns ``split``, ``label``, ``numbers`` (array) and ``tokens`` (array). Tokens use
feature hashing, so no vocabulary is collected and the model size is independent of the data.
"""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.session import materialize, unique_work_dir

TRAIN, TEST = "train", "test"

# Labelled rows whose id is divisible by this value go to the test set.
HOLDOUT_MODULUS = 5

NUM_HASH_FEATURES = 2**14

# Training stops when the relative improvement in loss falls below this value.
TOLERANCE = 1e-4

# Reaching this many iterations raises an error rather than returning an unconverged model.
ITERATION_LIMIT = 10_000


def split_by_id(id_col: str, label: Column, unlabelled_split: str) -> Column:
    """Assign ``train`` or ``test`` by row id, or ``unlabelled_split`` where ``label`` is null."""
    is_held_out = F.col(id_col) % HOLDOUT_MODULUS == 0
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )


def token(name: str, *values: Column) -> Column:
    """Build a categorical feature token, treating null as its own category."""
    parts = [F.coalesce(value.cast("string"), F.lit("?")) for value in values]
    return F.concat_ws("|", F.lit(name), *parts)


def numbers(values: Sequence[Column]) -> Column:
    """Build an array of numeric features, filling nulls with 0."""
    return F.array(*[F.coalesce(value.cast("double"), F.lit(0.0)) for value in values])


def predict_probability(examples: DataFrame) -> DataFrame:
    """Fit logistic regression on the training split and add P(label = 1) as ``estimate``."""

    def fit(train_df: DataFrame, rows: int):
        return LogisticRegression(**_regression_params(rows)).fit(train_df)

    return _fit_and_predict(
        examples, fit, vector_to_array(F.col("probability"))[1], without_labels=0.5
    )


def predict_value(examples: DataFrame) -> DataFrame:
    """Fit ridge regression on the training split and add its prediction as ``estimate``."""

    def fit(train_df: DataFrame, rows: int):
        return LinearRegression(solver="l-bfgs", **_regression_params(rows)).fit(
            train_df
        )

    return _fit_and_predict(examples, fit, F.col("prediction"), without_labels=0.0)


def _regression_params(rows: int) -> dict:
    # An L2 penalty weighted like one row, on unscaled features, prevents overfitting rare tokens.
    return {
        "regParam": 1 / rows,
        "standardization": False,
        "maxIter": ITERATION_LIMIT,
        "tol": TOLERANCE,
    }


def _fit_and_predict(
    examples: DataFrame, fit_fn, estimate: Column, without_labels: float
) -> DataFrame:
    """Fit on the training split and score all rows. A constant label is used as the estimate."""
    examples = materialize(examples)
    is_training = F.col("split") == TRAIN
    train_count, min_label, max_label, num_numeric_features = (
        examples.filter(is_training)
        .agg(F.count("*"), F.min("label"), F.max("label"), F.max(F.size("numbers")))
        .first()
    )
    if min_label == max_label:
        return examples.withColumn(
            "estimate", F.lit(without_labels if train_count == 0 else min_label)
        )

    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="_tokens",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    vectors = hashing_tf.transform(examples).withColumn(
        "_numbers", array_to_vector(F.col("numbers"))
    )
    vectors = vectors.withMetadata(
        "_numbers", {"ml_attr": {"num_attrs": num_numeric_features}}
    )
    assembler = VectorAssembler(inputCols=["_numbers", "_tokens"], outputCol="features")
    features = assembler.transform(vectors)
    model = fit_fn(features.filter(is_training), train_count)
    if model.summary.totalIterations >= ITERATION_LIMIT:
        raise RuntimeError(
            f"the model has not converged after {ITERATION_LIMIT} iterations"
        )
    scored = _strip_training_summary(model, examples.sparkSession).transform(features)
    return scored.select(*examples.columns, estimate.alias("estimate"))


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload a classifier to drop its training summary, so it can be sent to executors.

    The summary references the Spark session, which is no longer serialisable once it has observed
    any metric.
    """
    if not isinstance(model, LogisticRegressionModel):
        return model
    model.save(path := unique_work_dir(spark, "model"))
    return LogisticRegressionModel.load(path)
