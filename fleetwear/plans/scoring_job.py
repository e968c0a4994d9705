"""Scoring jobs that apply published classifiers to feature rows and write the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType

from fleetwear.learning.walk_forward import WalkForward
from fleetwear.schemas import ATTRIBUTES, KEY_SCHEMA, build_schema
from fleetwear.sources.scratch import materialize, store
from fleetwear.sources.tables import read_table


def run_scoring_job(
    spark: SparkSession, features_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Read feature rows from a table or CSV and score them like `score_features`. No label column is required."""
    models = WalkForward.load(spark, model_path)
    return _write_scores(
        models,
        read_table(spark, features_path, _required_input_schema(models), others=True),
        output_path,
    )


def score_features(features: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Write and return one row per input row and published classifier, with `predicted_failure` and `risk`.

    Only the saved model files are required. Raises `SchemaError` if a predictor column is missing.
    """
    return _write_scores(
        WalkForward.load(features.sparkSession, model_path), features, output_path
    )


def run_backtest_job(
    spark: SparkSession, dataset_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Write and return each split's test rows from a labelled dataset, with its classifier's `predicted_failure`."""
    models = WalkForward.load(spark, model_path)
    dataset = read_table(
        spark,
        dataset_path,
        build_schema(_required_input_schema(models), failure=StringType()),
        others=True,
    )
    return _overwrite_predictions(models.predict(dataset), output_path)


def _required_input_schema(models: WalkForward) -> StructType:
    """Return the schema of the keys and predictors, each predictor numeric or string as it was in training."""
    encoder = models.classifiers[0].encoder
    declared_types = {
        field.name: field.dataType
        for field in ATTRIBUTES
        if isinstance(field.dataType, NumericType)
    }
    numeric_types = {
        name: declared_types.get(name, DoubleType()) for name in encoder.numeric
    }
    return build_schema(
        KEY_SCHEMA,
        **{name: numeric_types.get(name, StringType()) for name in encoder.predictors}
    )


def _write_scores(
    models: WalkForward, features: DataFrame, output_path: str
) -> DataFrame:
    """Write scores as safely as `_overwrite_predictions`, but expand rows per classifier only in the final write."""
    return store(models.score(features, eager=True), output_path)


def _overwrite_predictions(predictions: DataFrame, output_path: str) -> DataFrame:
    """Materialize all predictions before overwriting, so that invalid input leaves the previous output intact."""
    return store(materialize(predictions), output_path)
