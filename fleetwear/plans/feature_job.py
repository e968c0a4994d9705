"""Feature job that builds a labelled CSV dataset from the five raw inputs."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwear.features.codes import Codes
from fleetwear.features.events import AGE_CUTOFF
from fleetwear.features.table import Instants, build_dataset, instants_of
from fleetwear.functions.time import Time
from fleetwear.operators.describe import describe_numeric, preview
from fleetwear.plans.report import Report
from fleetwear.profiling.inputs import row_counts
from fleetwear.schemas import ATTRIBUTES, ERROR_CODES, KEYS
from fleetwear.session import run_concurrently
from fleetwear.sources.scratch import materialize
from fleetwear.sources.tables import InputPaths, read_inputs, write_dataset

# Inclusive start and end timestamps of the default export period.
DEFAULT_PERIOD = ("2015-06-15 01:00:00", "2015-10-15 01:00:00")


@dataclass(frozen=True)
class FeatureJobResult:
    dataset: DataFrame
    report: Report


def run_feature_job(
    spark: SparkSession,
    paths: InputPaths,
    output_path: str,
    start: Time | None,
    end: Time | None,
    horizon_bins: int = 0,
    attributes: StructType = ATTRIBUTES,
    codes: Codes = Codes(),
    age_cutoff: Time = AGE_CUTOFF,
    compress: bool = True,
) -> FeatureJobResult:
    """Write the labelled feature rows from `start` to `end` inclusive as CSV, overwriting `output_path`.

    With `horizon_bins`, a failure also labels that many preceding bins. The dataset is materialized in the shared
    scratch directory before `output_path` is modified, so invalid input leaves the previous output intact.
    Uncompressed CSV uses more disk than the rest of the job combined, so the part files are gzipped unless
    `compress` is False.
    """
    inputs = read_inputs(spark, paths, attributes)
    report = Report(spark)
    standardized = codes.standardize(inputs)
    input_sections = {
        "Input rows": partial(row_counts, inputs.by_name()),
        "Unlisted codes": partial(codes.unlisted, inputs),
    }

    # Materialize the readings once, since the axis, the features and the error summary all reuse them.
    def materialize_instants() -> Instants:
        instants = instants_of(standardized.telemetry, standardized.errors)
        return replace(instants, rows=materialize(instants.rows))

    instants, _ = run_concurrently(
        spark, [materialize_instants, partial(report.add, input_sections)]
    )
    axis = instants.axis()

    def materialize_dataset() -> DataFrame:
        return materialize(
            build_dataset(
                standardized, start, end, horizon_bins, age_cutoff, instants, axis
            )
        )

    error_sections = {
        "Errors per reading": partial(
            describe_numeric, instants.reduced(axis), ERROR_CODES
        )
    }
    dataset, _ = run_concurrently(
        spark, [materialize_dataset, partial(report.add, error_sections)]
    )
    dataset_sections = {"First rows": partial(preview, dataset, [*KEYS, "failure"])}
    run_concurrently(
        spark,
        [
            partial(write_dataset, dataset, output_path, compress),
            partial(report.add, dataset_sections),
        ],
    )
    return FeatureJobResult(dataset, report)
