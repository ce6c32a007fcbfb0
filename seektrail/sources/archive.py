"""Schemas and readers for the archive's five activity tables and its state store requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from seektrail.vocabulary import (
    APP_EVENTS,
    BOOKMARKS,
    KEYSTROKES,
    QUERIES,
    SOURCES,
    VISITS,
)

SHARED_COLUMNS = {
    "seq": "bigint",
    "user_id": "string",
    "study_id": "string",
    "url": "string",
    "ts_ms": "bigint",
    "msg_ts": "timestamp",
}
SOURCE_SPECIFIC_COLUMNS = {
    VISITS: {"visit_state": "string"},
    BOOKMARKS: {
        "bookmark_action": "string",
        "relevant": "boolean",
        "user_made": "boolean",
    },
    KEYSTROKES: {"key_code": "int"},
    QUERIES: {"query_text": "string"},
    APP_EVENTS: {"event_type": "string", "event_source": "string"},
}
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, store_name string, lookup_key string,"
    " from_ms bigint, to_ms bigint"
)

# Only records with a user ID and a timestamp contribute to metrics.
VALID_RECORD_FILTER = "user_id IS NOT NULL AND ts_ms IS NOT NULL"

# ``origin`` encodes its table as an index into this list, which sorts like the name but is cheaper.
_TABLE_NAMES = sorted(SOURCES)


class SchemaMismatch(ValueError):
    """Raised when a column of an input table is missing or has the wrong type."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def table_schema(source: str) -> str:
    """Return the expected schema of an archive table as a DDL string."""
    columns = SHARED_COLUMNS | SOURCE_SPECIFIC_COLUMNS[source]
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def check_schemas(spark: SparkSession, data_dir: str) -> None:
    """Raise `SchemaMismatch` unless all five tables have the expected columns and types."""
    errors = []
    for source in SOURCES:
        actual_types = dict(spark.read.parquet(table_path(data_dir, source)).dtypes)
        errors += [
            f"{source}.{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in (
                SHARED_COLUMNS | SOURCE_SPECIFIC_COLUMNS[source]
            ).items()
            if actual_types.get(name) != data_type
        ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def union_archive_tables(tables: dict[str, DataFrame], *extra_exprs: str) -> DataFrame:
    """Union archive tables, keyed by name, into a single activity DataFrame.

    ``at_ms`` is set to the client timestamp, and `extra_exprs` are appended as extra columns.
    """

    def align_schema(source: str, table: DataFrame) -> DataFrame:
        source_specific_exprs = [
            name if column_source == source else f"CAST(NULL AS {data_type}) AS {name}"
            for column_source, columns in SOURCE_SPECIFIC_COLUMNS.items()
            for name, data_type in columns.items()
        ]
        return table.selectExpr(
            f"'{source}' AS source",
            *SHARED_COLUMNS,
            *source_specific_exprs,
            "ts_ms AS at_ms",
            f"struct({_TABLE_NAMES.index(source)}Y AS table_number, seq) AS origin",
            *extra_exprs,
        )

    return reduce(
        DataFrame.union,
        (align_schema(source, table) for source, table in tables.items()),
    )


def table_name_expr(origin_column: str = "origin") -> str:
    """Return a SQL expression that resolves a record's origin to its source table name."""
    return (
        f"elt({origin_column}.table_number + 1, {', '.join(map(repr, _TABLE_NAMES))})"
    )


def provenance_exprs() -> tuple[str, str]:
    """Return SQL expressions that extract ``source_table`` and ``seq`` from ``origin``."""
    return f"{table_name_expr()} AS source_table", "origin.seq"


def read_records(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Read all records, including invalid ones, from the given tables (default: all five)."""
    return union_archive_tables(
        {
            source: spark.read.schema(table_schema(source)).parquet(
                table_path(data_dir, source)
            )
            for source in sources or SOURCES
        }
    )


def read_activity(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Read valid records from the given tables (default: all five) as an activity DataFrame."""
    return read_records(spark, data_dir, *sources).filter(VALID_RECORD_FILTER)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests that dashboards made against the per-user state stores."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        table_path(data_dir, "state_requests")
    )
