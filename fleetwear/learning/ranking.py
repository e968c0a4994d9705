"""Ranking of machines by current failure risk, for prioritizing maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from fleetwear.learning.classifier import FailureClassifier
from fleetwear.operators.ordering import sort_and_number
from fleetwear.schemas import KEYS
from fleetwear.sources.scratch import materialize


def rank_by_risk(
    classifier: FailureClassifier, latest_features_df: DataFrame
) -> DataFrame:
    """Score one feature row per machine and assign `risk_rank` by descending risk, breaking ties by machine ID."""
    # Materialize the scores first: a global sort reads its input twice, once to sample it.
    scored_df = materialize(
        classifier.assess(latest_features_df).select(*KEYS, "risk", "likely_comp")
    )
    ranked_df = sort_and_number(
        scored_df, [desc("risk"), asc("machineid")], "risk_rank"
    )
    return ranked_df.select(*scored_df.columns, "risk_rank")
