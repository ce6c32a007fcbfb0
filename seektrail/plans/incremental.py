"""Maintain a table of current metrics from incremental loads of the archive."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seektrail.operators import daily, totals
from seektrail.operators.combine import lookup
from seektrail.sources.archive import read_activity
from seektrail.sources.files import read_table, replace_table
from seektrail.sources.keyed_table import KeyedTable
from seektrail.vocabulary import BOOKMARKS, KEYSTROKES, QUERIES, VISITS
from seektrail.workspace import materialize, scratch_dir

SOURCES = (VISITS, BOOKMARKS, KEYSTROKES, QUERIES)

_KEYS = ["user_id", "metric_type"]
_SCHEMA = "user_id string, metric_type string, metric_value double"


class IncrementalMetrics:
    """Incrementally maintain the five running metrics in `store_dir`.

    Late-arriving records are ordered by client time and can increase, decrease or delete a value,
    so the records are retained, partitioned by day, along with per-user daily summaries. A load
    reads only the affected day partitions and recomputes its users' metrics from their summaries.
    The load is committed to the ledger last; until then, a retry overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark = spark
        self._records_dir = f"{store_dir}/records"
        self._summaries_dir = f"{store_dir}/summaries"
        self._ledger_dir = f"{store_dir}/loads"
        self._table = KeyedTable(spark, f"{store_dir}/metrics", _KEYS, _SCHEMA)

    def applied_loads(self) -> DataFrame:
        """Return the ledger, with the name and zero-based number of each committed load."""
        return read_table(
            self._spark, self._ledger_dir, "load_name string, load_number int"
        )

    def current(self) -> DataFrame:
        """Return one row per user and non-null metric as of the last committed load."""
        return self._table.read(before=self.applied_loads().count()).dropna(
            subset="metric_value"
        )

    def apply(self, load_name: str, activity: DataFrame) -> bool:
        """Apply a load and return True, or return False if `load_name` is already committed."""
        ledger = self.applied_loads()
        if not ledger.filter(F.col("load_name") == load_name).isEmpty():
            return False

        load_number = ledger.count()
        by_day = daily.with_day(activity).hint("rebalance", "day")
        loaded = replace_table(
            by_day, f"{self._records_dir}/load_number={load_number}", "day"
        )
        affected_user_days = materialize(loaded.select("user_id", "day").distinct())
        users = affected_user_days.select("user_id")

        new_summaries = daily.summarise(
            self._records_of(affected_user_days, by_day.schema)
        )
        summaries = KeyedTable(
            self._spark, self._summaries_dir, daily.KEYS, new_summaries.schema
        )
        summaries.upsert(new_summaries, load_number)
        values = daily.compute_final_values(
            materialize(summaries.read(load_number + 1, matching=users))
        )
        previous = self._table.read(before=load_number, matching=users)
        changes = (
            totals.final_metrics(values)
            .join(
                previous.withColumnRenamed("metric_value", "stored_value"),
                _KEYS,
                "full",
            )
            .filter("NOT metric_value <=> stored_value")
        )
        self._table.upsert(changes, load_number, keep=F.isnotnull("metric_value"))

        entry = self._spark.range(0, 1, numPartitions=1).select(
            F.lit(load_name).alias("load_name")
        )
        replace_table(entry, f"{self._ledger_dir}/load_number={load_number}")
        return True

    def _records_of(self, user_days: DataFrame, schema: StructType) -> DataFrame:
        """Read the records for the given (user_id, day) pairs across all loads."""
        days = ",".join(
            str(row.day) for row in user_days.select("day").distinct().collect()
        )
        records = read_table(
            self._spark, self._records_dir, schema, f"*/day={{{days}}}"
        )
        return materialize(lookup(records, user_days, ["user_id", "day"], "left_semi"))


def apply_load(spark: SparkSession, load_dir: str, store_dir: str) -> DataFrame:
    """Idempotently load the archive tables in `load_dir` and return the current metrics."""
    store = IncrementalMetrics(spark, store_dir)
    store.apply(load_dir.rstrip("/"), read_activity(spark, load_dir, *SOURCES))
    return store.current()


def incremental_metrics_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Build the current metrics table by loading the archive in equal arrival-time intervals."""
    output_dir = output_dir or scratch_dir(spark, "incremental")
    activity = read_activity(spark, data_dir, *SOURCES)
    arrival_ms = F.unix_millis("msg_ts")
    min_ms, max_ms = activity.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
    if min_ms is not None:
        boundaries = [
            min_ms + (max_ms + 1 - min_ms) * i // loads for i in range(loads + 1)
        ]
        for start, end in pairwise(boundaries):
            load = activity.filter(arrival_ms.between(start, end - 1))
            IncrementalMetrics(spark, output_dir).apply(f"arrivals-{start}-{end}", load)
    return IncrementalMetrics(spark, output_dir).current()
