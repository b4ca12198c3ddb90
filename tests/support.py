"""Test helpers for building small tables and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmart.sources.schemas import RAW_TABLES

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ts = datetime.fromisoformat


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, tables):
    """Write all raw tables to `data_dir` as Parquet. Those not in `tables` are written empty."""
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def multiset(rows):
    """Count occurrences of each row for order-insensitive comparison, rounding floats."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_rows(df, *columns):
    return multiset((df.select(*columns) if columns else df).collect())


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over the raw tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = collect_rows(df)
    expected = multiset(expected)
    assert (
        actual == expected
    ), f"extra: {actual - expected}, missing: {expected - actual}"


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def watching(note):
    """Call `note` with each DataFrame that any thread is about to write as Parquet or collect."""
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def patched_write(writer, *args):
        note(writer._df)
        return original_write(writer, *args)

    def patched_collect(df):
        note(df)
        return original_collect(df)

    with (
        patch.object(DataFrameWriter, "parquet", patched_write),
        patch.object(DataFrame, "collect", patched_collect),
    ):
        yield


@contextmanager
def plans_run():
    """Capture the physical plan of every DataFrame written or collected within the block."""
    plans = []
    with watching(lambda df: plans.append(get_query_plan(df))):
        yield plans


@contextmanager
def files_scanned():
    """Capture one input file per scan for every DataFrame written or collected within the block."""
    paths = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if scan.getClass().getSimpleName() == "FileSourceScanExec":
                paths.extend(list(scan.relation().inputFiles())[:1])

    with watching(record_scans):
        yield paths


def run_concurrently(spark, job, cases):
    """Run `job(session, case)` in a new session per case and return the completed futures by case.

    Query planning dominates the runtime of small jobs, so several can share the same cores.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(job, spark.newSession(), case) for case in cases}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
