"""Helpers for building small test tables and comparing results."""

import gzip
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table, rows):
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def append_tables(warehouse, tables):
    for table, rows in tables.items():
        warehouse.append(table, create_df(warehouse.spark, table, rows))


def write_snapshot(folder, tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), f"{folder}/{table.name}.parquet"
        )
    return str(folder)


def write_dump(path, lines):
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def read_rows(folder, table):
    rows = pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def run_sql(folder, sql):
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def assert_rows(result_df, expected):
    """Assert the DataFrame has exactly these rows, in any order. Floats use a 1e-9 tolerance."""

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, abs_tol=1e-9)
        return left == right

    actual_rows = sorted(map(tuple, result_df.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row!r} is not {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def track_computed_rows(df):
    """Return an equivalent DataFrame and an accumulator that counts its computed rows."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def collect_stage_metrics(spark, action):
    """Run the action and return its total input and shuffle write record counts."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session Spark evicts skipped stages from the status store. They have no rows anyway.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return SimpleNamespace(
        read=sum(stage.inputRecords() for stage in stages),
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )


@contextmanager
def override_spark_conf(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def fail_on_write(warehouse, table, after_write=False):
    """Raise Interrupted before a write to the table, or after it if `after_write` is set."""

    def inject_failure(write):
        def wrapper(target, *args):
            result = (
                write(target, *args) if after_write or target is not table else None
            )
            if target is table:
                raise Interrupted(table.name)
            return result

        return wrapper

    write_methods = ("append", "replace", "_log_changes")
    vars(warehouse).update(
        {name: inject_failure(getattr(warehouse, name)) for name in write_methods}
    )
    try:
        yield
    finally:
        for name in write_methods:
            delattr(warehouse, name)
