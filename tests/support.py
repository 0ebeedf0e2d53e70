"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens import schema
from staylens.sources.tables import parquet_stream

DAY_START = datetime(2025, 6, 13)

TABLE_SCHEMAS = {
    "raw_events": schema.RAW_EVENTS_SCHEMA,
    "topic_messages": schema.MESSAGES_SCHEMA,
    "jsonl_lines": schema.LINES_SCHEMA,
    "city_stats_log": schema.CITY_STATS_VERSIONS_SCHEMA,
}


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return a naive UTC timestamp on the default test date, offset by `days`."""
    return datetime.fromisoformat(f"{DAY_START.date()}T{time_of_day}") + timedelta(
        days=days
    )


def make_df(
    spark: SparkSession, records: list[dict], spark_schema: StructType | None = None
) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing fields are null, and naive timestamps are treated as UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, spark_schema and to_arrow_schema(spark_schema))
    )


def event(event_type: str | None, time_of_day: str | None = "10:00", **fields) -> dict:
    """Build an event record with default session and user IDs."""
    return {
        "user_id": "u",
        "session_id": "s",
        "event_type": event_type,
        "timestamp": time_of_day and at(time_of_day),
        **fields,
    }


def with_record_ids(records: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Convert events to raw store rows, assigning sequential record IDs in input order."""
    return [
        {"record_id": index, "batch_id": 0, **record}
        for index, record in enumerate(records, first_id)
    ]


def events(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, with_record_ids(records), schema.RAW_EVENTS_SCHEMA)


def payload(
    event_type: str, location: str | None, time_of_day: str | None, **fields
) -> bytes:
    timestamp = time_of_day and at(time_of_day).isoformat()
    return json.dumps(
        {
            "event_type": event_type,
            "location": location,
            "timestamp": timestamp,
            **fields,
        }
    ).encode()


def make_topic_records(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[dict]:
    """Wrap payloads as records in a single topic partition."""
    return [
        {
            "topic_partition": 0,
            "topic_offset": offset,
            "arrived_at": at("12:00"),
            "payload": content,
        }
        for offset, content in enumerate(payloads, first_offset)
    ]


def messages(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    return make_df(spark, make_topic_records(payloads), schema.MESSAGES_SCHEMA)


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    records = [
        {"line_id": index, "file_name": "file", "line_text": text}
        for index, text in enumerate(texts)
    ]
    return make_df(spark, records, schema.LINES_SCHEMA)


def add_to_table(data_dir: Path, table_name: str, records: list[dict]) -> None:
    """Append records to a table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        table_dir / f"{file_index}.parquet",
    )


class StreamInputFolder:
    """A directory-backed streaming source that tests can append records to."""

    def __init__(self, spark: SparkSession, folder: Path, spark_schema: StructType):
        folder.mkdir()
        self._folder = folder
        self._columns = to_arrow_schema(spark_schema)
        self._sent = 0
        self.stream = parquet_stream(spark, str(folder), spark_schema)

    def add(self, records: list[dict]) -> None:
        staging_path = self._folder / "_unfinished"
        pq.write_table(pa.Table.from_pylist(records, self._columns), staging_path)
        staging_path.rename(self._folder / f"{self._sent}.parquet")
        self._sent += len(records)

    def add_payloads(self, *payloads: bytes | None) -> None:
        self.add(make_topic_records(payloads, self._sent))

    def add_events(self, *records: dict) -> None:
        self.add(with_record_ids(records, self._sent + 1))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = [table[name] for name in columns] or table.columns
    normalized = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in selected
    ]
    # Sort by floating-point columns last, since rounding errors can differ between two results.
    sort_indices = sorted(
        range(len(selected)),
        key=lambda index: pa.types.is_floating(selected[index].type),
    )
    records = zip(*(column.to_pylist() for column in normalized))
    return sorted(
        records,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=1e-12
            )
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} is not {get_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Count shuffle write records across all jobs that build and collect a DataFrame."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    jvm_context.addJobTag(job_tag)
    try:
        build_df().collect()
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(sql, data_dir))


def evaluate(
    spark: SparkSession, expression: Callable[[Column], Column], values: list
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"index": range(len(values)), "value": values}))
    return [
        result
        for _, result in rows(
            df.select("index", expression(F.col("value")).alias("result"))
        )
    ]


def read_stored_events(data_dir: str) -> list[dict]:
    """Read the raw events in `data_dir` as dictionaries with naive UTC timestamps."""
    table = pq.read_table(f"{data_dir}/raw_events.parquet")
    return [dict(zip(table.column_names, row)) for row in rows(table)]


def group_into_sorted_sessions(records: Iterable[dict]) -> list[list[dict]]:
    """Group events by session, sorted by timestamp and record ID. Skip events with no session ID or timestamp."""
    sessions = defaultdict(list)
    valid_records = (
        record
        for record in records
        if record["session_id"] is not None and record["timestamp"]
    )
    for record in sorted(valid_records, key=itemgetter("timestamp", "record_id")):
        sessions[record["session_id"]].append(record)
    return list(sessions.values())


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch write, so a restart retries the batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
