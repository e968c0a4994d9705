"""Failure labels for feature rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lag,
    last,
    least,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from fleetwear.functions.time import BIN_WIDTH, floor_time
from fleetwear.functions.values import has_keys
from fleetwear.operators.joins import look_up, shuffle_partitions
from fleetwear.operators.rolling import repartition_by_machine
from fleetwear.operators.timeline import assign_overlapping_blocks, following_window
from fleetwear.schemas import COMPONENTS, KEYS, NO_FAILURE
from fleetwear.sources.scratch import materialize

# The failure's own bin plus the seven preceding bins cover 24 hours.
HORIZON_BINS = 7

# A failure with more duplicates than this is a hot key, and its output rows are generated across several tasks.
HOT_KEY_MIN_ROWS = 1000


class FailureLabeler:
    """Label feature rows (one per machine and bin) with the failure at the same timestamp, or 'none'.

    Follows left join semantics: a row is repeated for each matching failure, and unmatched failures are dropped.
    With a horizon, failures with a null code are ignored, and a row without a failure takes the next label within
    `horizon_bins` bins. Ties go to the smallest label.

    Failures are counted per bin and unioned with the feature rows rather than joined. Other per-machine window
    operations can run between `interleave`, `attach` and `unfold` and reuse the same shuffle.
    """

    def __init__(self, failures: DataFrame, horizon_bins: int = 0):
        aligned_df = failures.filter(
            has_keys() & (col("datetime") == floor_time("datetime", BIN_WIDTH))
        )
        cleaned_df = (
            aligned_df.dropna(subset="failure")
            if horizon_bins
            else aligned_df.fillna(NO_FAILURE, "failure")
        )
        self._counts = cleaned_df.groupBy(*KEYS, "failure").agg(
            count("*").alias("_copies")
        )
        self._horizon_bins = horizon_bins

    def interleave(
        self, bins_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Union the bins with one marker row per machine and bin that has failures.

        Preserves the partitioning if `bins_df` came from `repartition_by_machine` with the same `num_partitions`.
        """
        markers_df = self._counts.groupBy(*KEYS).agg(
            collect_list(struct("failure", "_copies")).alias("_failures")
        )
        return bins_df.unionByName(
            repartition_by_machine(markers_df, num_partitions), allowMissingColumns=True
        )

    def attach(self, timeline_df: DataFrame) -> DataFrame:
        """Add each bin's failures as a `_labels` array column and drop the marker rows."""
        is_bin = col("_failures").isNull()
        desc_window = Window.partitionBy("machineid").orderBy(desc("datetime"), is_bin)
        bin_failures = when(
            lag("datetime").over(desc_window) == col("datetime"),
            lag("_failures").over(desc_window),
        )
        bins_df = (
            timeline_df.withColumn("_labels", bin_failures)
            .filter(is_bin)
            .drop("_failures")
        )
        fallback_label = lit(NO_FAILURE)
        if self._horizon_bins:
            lookahead_window = desc_window.orderBy(desc("datetime")).rowsBetween(
                Window.unboundedPreceding, 0
            )
            fallback_label = coalesce(
                _next_label_within_horizon(
                    array_min("_labels.failure"), lookahead_window, self._horizon_bins
                ),
                fallback_label,
            )
        default_labels = array(
            struct(fallback_label.alias("failure"), lit(1).alias("_copies"))
        )
        return bins_df.withColumn("_labels", coalesce("_labels", default_labels))

    def unfold(self, bins_df: DataFrame) -> DataFrame:
        """Explode `_labels` into one row per label occurrence, in a `failure` column. Only hot keys are shuffled."""
        labeled_df = bins_df.select("*", inline("_labels")).drop("_labels")
        num_copies = col("_copies")
        if self._counts.filter(num_copies > HOT_KEY_MIN_ROWS).count():
            chunks = explode(sequence(num_copies, lit(1), lit(-HOT_KEY_MIN_ROWS)))
            hot_keys_df = labeled_df.filter(num_copies > HOT_KEY_MIN_ROWS).withColumn(
                "_copies", chunks
            )
            repartitioned_df = hot_keys_df.repartition(
                shuffle_partitions(bins_df), *KEYS, num_copies
            )
            labeled_df = labeled_df.filter(num_copies <= HOT_KEY_MIN_ROWS).unionByName(
                repartitioned_df
            )
        repeated_labels = array_repeat(
            "failure", least(num_copies, lit(HOT_KEY_MIN_ROWS)).cast("int")
        )
        return labeled_df.withColumn("failure", explode(repeated_labels)).drop(
            "_copies"
        )


def label_failures(
    features: DataFrame, failures: DataFrame, horizon_bins: int = 0
) -> DataFrame:
    """Add a `failure` column to an existing feature table. See `FailureLabeler`."""
    labeler = FailureLabeler(failures, horizon_bins)
    return labeler.unfold(labeler.attach(labeler.interleave(features)))


def with_horizon_label(
    dataset: DataFrame, horizon_bins: int = HORIZON_BINS
) -> DataFrame:
    """Add a `horizon_label` column to a labeled dataset, dropping rows with a null machine ID or timestamp.

    Rows labeled 'none' or null get the machine's next failing component within the horizon, defaulting to 'none'.
    Other rows keep their label. The horizon is time-based rather than row-based, so gaps do not extend it.
    """
    valid_df = dataset.filter(has_keys())
    failure = col("failure")
    component_failures_df = valid_df.groupBy(*KEYS).agg(
        F.min(when(failure.isin(COMPONENTS), failure)).alias("upcoming")
    )
    upcoming_df = (
        assign_overlapping_blocks(component_failures_df, ahead=BIN_WIDTH * horizon_bins)
        .withColumn(
            "upcoming",
            _next_label_within_horizon(
                col("upcoming"), following_window(["machineid"]), horizon_bins
            ),
        )
        .filter("own AND upcoming IS NOT NULL")
        .select(struct(*KEYS).alias("_instant"), "upcoming")
    )
    label = coalesce(nullif(failure, lit(NO_FAILURE)), "upcoming", lit(NO_FAILURE))
    joined_df = look_up(
        valid_df.withColumn("_instant", struct(*KEYS)),
        materialize(upcoming_df),
        "_instant",
    )
    return joined_df.select(*dataset.columns, label.alias("horizon_label"))


def _next_label_within_horizon(
    label: Column, lookahead_window: WindowSpec, horizon_bins: int
) -> Column:
    """Return the next non-null label within the horizon.

    `lookahead_window` must be ordered by descending time, with a frame that ends at the current row.
    """
    next_failure = last(
        when(label.isNotNull(), struct("datetime", label.alias("label"))), True
    ).over(lookahead_window)
    return when(
        next_failure["datetime"] <= col("datetime") + lit(BIN_WIDTH * horizon_bins),
        next_failure["label"],
    )
