"""Legacy deviations from the metric definitions that older consumers and past studies depend on."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seektrail.functions.clock import SECOND_MS, Expiry
from seektrail.operators.combine import lookup, union_by_name
from seektrail.operators.ordered import ORDER_COLUMNS, with_previous
from seektrail.vocabulary import (
    BOOKMARKS,
    KEYSTROKES,
    PAGE_STAY,
    QUERIES,
    TOTAL_PAGE_STAY,
    WRITING_TIME,
)


@dataclass(frozen=True)
class Quirks:
    """Backward-compatibility flags. With all disabled, every method returns its input unchanged.

    Attributes:
        first_gap_in_ms: Add the first gap of a writing time in milliseconds instead of seconds,
            so that gaps of 200, 300 and 400 ms give totals of 200, 200.3 and 200.7.
        user_id_as_study: Use the user id as the study id for bookmarks, keystrokes and queries.
        swap_stay_names: Swap the metric names of individual page stays and their totals.
    """

    first_gap_in_ms: bool = False
    user_id_as_study: bool = False
    swap_stay_names: bool = False

    def on_activity(self, activity: DataFrame) -> DataFrame:
        """Apply `user_id_as_study`."""
        if not self.user_id_as_study:
            return activity
        is_affected_source = F.col("source").isin(BOOKMARKS, KEYSTROKES, QUERIES)
        study_id = F.when(is_affected_source, F.col("user_id")).otherwise(
            F.col("study_id")
        )
        return activity.withColumn("study_id", study_id)

    def on_increments(
        self,
        increments: DataFrame,
        expiry: Expiry | None = None,
        is_new: Column | bool = True,
        persist_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply `first_gap_in_ms`. Rows where `is_new` is false are carried-over totals, not gaps.

        If every gap has a user and a unique origin, pass a `persist_fn` that persists a DataFrame.
        Without `expiry`, a lookup table of each user's first gap then avoids sorting all gaps.
        """
        if not self.first_gap_in_ms:
            return increments
        is_gap = F.col("metric_type") == WRITING_TIME
        gaps = increments.filter(is_gap)
        if persist_fn and not expiry:
            sort_key = F.struct(*ORDER_COLUMNS)
            first_gaps = persist_fn(
                gaps.groupBy("user_id").agg(F.min(sort_key).alias("first"))
            )
            gaps = lookup(gaps, first_gaps, ["user_id"])
            is_first_gap = (sort_key == F.col("first")) & is_new
        else:
            gaps = with_previous(gaps, ["user_id"], "at_ms")
            is_first_gap = F.isnull("previous") & is_new
        if expiry:
            is_first_gap |= expiry.deadline(F.col("previous.at_ms")) <= F.col("at_ms")
        amount = F.col("amount") * F.when(is_first_gap, SECOND_MS).otherwise(1)
        return union_by_name(
            increments.filter(~is_gap),
            gaps.withColumn("amount", amount).select(increments.columns),
        )

    def on_metrics(self, metrics: DataFrame) -> DataFrame:
        """Apply `swap_stay_names`."""
        if not self.swap_stay_names:
            return metrics
        name_mapping = {PAGE_STAY: TOTAL_PAGE_STAY, TOTAL_PAGE_STAY: PAGE_STAY}
        return metrics.replace(name_mapping, subset="metric_type")


ALL_QUIRKS = Quirks(first_gap_in_ms=True, user_id_as_study=True, swap_stay_names=True)
