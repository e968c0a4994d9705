"""Time-based train/test splits, which ensure that test rows are always later than training rows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from fleetwear.functions.time import Time, as_datetime, timestamp_literal

SUBSETS = ["train", "gap", "test"]


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split with exclusive time bounds. The test period is open-ended unless `test_before` is set.

    The gap between the two periods prevents leakage through rolling windows and label horizons.
    """

    train_before: Time
    test_after: Time
    test_before: Time | None = None

    def __post_init__(self):
        if as_datetime(self.test_after) < as_datetime(self.train_before):
            raise ValueError(
                f"testing after {self.test_after} overlaps training before {self.train_before}"
            )

    def in_train(self) -> Column:
        return col("datetime") < timestamp_literal(self.train_before)

    def in_test(self) -> Column:
        after_start = col("datetime") > timestamp_literal(self.test_after)
        return (
            after_start
            if self.test_before is None
            else after_start & (col("datetime") < timestamp_literal(self.test_before))
        )

    def side(self) -> Column:
        """Return each row's subset: 'train', 'test', or 'gap' if it is in neither."""
        return (
            when(self.in_train(), "train").when(self.in_test(), "test").otherwise("gap")
        )


# Default splits for training on an exported dataset.
DATASET_SPLITS = (
    TimeSplit("2015-08-15 01:00:00", "2015-08-26 01:00:00"),
    TimeSplit("2015-08-16 01:00:00", "2015-09-05 01:00:00"),
    TimeSplit("2015-09-06 01:00:00", "2015-09-18 01:00:00"),
)

# Default splits for training directly on the raw inputs.
RAW_SPLITS = (
    TimeSplit("2015-07-31 01:00:00", "2015-08-01 01:00:00"),
    TimeSplit("2015-08-31 01:00:00", "2015-09-01 01:00:00"),
    TimeSplit("2015-09-30 01:00:00", "2015-10-01 01:00:00"),
)
