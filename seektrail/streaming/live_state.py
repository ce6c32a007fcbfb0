"""Read the state of the live application, while it runs or after it has stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators.combine import union_by_name
from seektrail.operators.totals import as_metrics
from seektrail.plans import stores
from seektrail.sources import files
from seektrail.sources.metric_messages import METRIC_COLUMNS
from seektrail.streaming import clocks, page_state, user_totals
from seektrail.streaming.page_state import VISIT
from seektrail.streaming.stage import get_last_committed_batch_id
from seektrail.streaming.user_totals import KEYSTROKE, STUDY
from seektrail.vocabulary import METRICS, RELEVANT_BOOKMARKS, TOTAL_COVER

# Subdirectories of the state directory for the application's two stages.
TOTALS_FOLDER = "totals"
CLOCKS_FOLDER = "clocks"

# The eight stores that dashboards query, mapped to the row type that each one holds.
_USER_STORES = {
    **stores.METRIC_STORES,
    stores.KEYSTROKE_STORE: KEYSTROKE,
    stores.STAY_STORE: VISIT,
    stores.STUDY_STORE: STUDY,
}
_PAGE_STORES = {
    "seen_pages": TOTAL_COVER,
    "set_bookmarks": RELEVANT_BOOKMARKS,
    "open_visits": VISIT,
}
STORE_NAMES = (*_USER_STORES, *_PAGE_STORES, "boundaries", "running_clocks")


class LiveState:
    """A snapshot of all per-user stores as of the last micro-batch that Spark committed.

    In-progress and failed batches are not visible, even if some of their writes have completed.
    Nothing is read from the log. Take a new snapshot for each set of requests, since a running job
    deletes the files of old snapshots.

    Attributes:
        batch_id: ID of the last committed micro-batch, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        if not files.exists(spark, f"{state_dir}/checkpoint"):
            raise FileNotFoundError(f"no job has left state in {state_dir}")
        self._spark = spark
        self._totals_dir = f"{state_dir}/{TOTALS_FOLDER}"
        self._clocks_dir = f"{state_dir}/{CLOCKS_FOLDER}"
        self.batch_id = get_last_committed_batch_id(spark, self._totals_dir)

    def entries(self, user_ids_df: DataFrame | None = None) -> DataFrame:
        """Return the eight stores in `stores.store_entries` format, optionally filtered by user."""
        row_type = F.col("metric_type")
        df = as_metrics(
            self._values(user_ids_df).filter(row_type.isin(*_USER_STORES.values()))
        )
        number_value = F.when(row_type == KEYSTROKE, F.col("ts_ms")).otherwise(
            F.col("metric_value")
        )
        return df.select(
            row_type.alias("store_name"),
            "user_id",
            number_value.alias("number_value"),
            F.when(row_type == STUDY, F.col("study_id")).alias("text_value"),
        ).replace(
            {type_name: name for name, type_name in _USER_STORES.items()},
            subset="store_name",
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Resolve each point lookup request as found, missing or unknown_store."""
        user_ids_df = requests_df.selectExpr("lookup_key AS user_id")
        return stores.answer_lookups(requests_df, self.entries(user_ids_df))

    def store(self, name: str, user_id: str | None = None) -> DataFrame:
        """Read one of the stores in `STORE_NAMES`, optionally filtered to one user.

        The page and clock stores are read from Spark's state store, as of its latest commit.
        """
        if name in _USER_STORES:
            entries_df = self.entries(self._only(user_id))
            df = entries_df.filter(F.col("store_name") == name).drop("store_name")
        elif name in _PAGE_STORES:
            df = page_state.read_active_flags(
                self._spark, self._totals_dir, _PAGE_STORES[name]
            )
        elif name == "boundaries":
            table = user_totals.typing_table(self._spark, self._totals_dir)
            df = (
                table.read(self.batch_id + 1, self._only(user_id))
                .select(*table.keys)
                .dropna()
            )
        elif name == "running_clocks":
            df = clocks.running_clocks(self._spark, self._clocks_dir)
        else:
            raise KeyError(f"unknown store: {name}")
        return _filter_by_user(df, user_id)

    def current_values(self, user_id: str | None = None) -> DataFrame:
        """Return the latest unexpired value of each metric, optionally filtered to one user."""
        values_df = self._values(self._only(user_id)).filter(
            F.col("metric_type").isin(*METRICS)
        )
        dfs = as_metrics(values_df), clocks.read_latest_ticks(
            self._spark, self._clocks_dir
        )
        latest_df = union_by_name(
            *(df.selectExpr(*METRIC_COLUMNS, "at_ms AS updated_ms") for df in dfs)
        )
        return _filter_by_user(latest_df, user_id)

    def _values(self, user_ids_df: DataFrame | None) -> DataFrame:
        table = user_totals.values_table(self._spark, self._totals_dir)
        return table.read(before=self.batch_id + 1, matching=user_ids_df)

    def _only(self, user_id: str | None) -> DataFrame | None:
        if user_id is None:
            return None
        return self._spark.range(1, numPartitions=1).select(
            F.lit(user_id).alias("user_id")
        )


def _filter_by_user(df: DataFrame, user_id: str | None) -> DataFrame:
    return df if user_id is None else df.filter(F.col("user_id") == user_id)
