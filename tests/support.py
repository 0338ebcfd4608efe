"""Helpers for building tables and comparing results."""

import datetime as dt
import math
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ballotmill.jobs.stated_sql import load_sql_statements
from ballotmill.schemas import LOAD_LOG_TABLES, SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name not in LOAD_LOG_TABLES]


def at_minute(minute):
    return dt.datetime(2023, 9, 1, tzinfo=dt.UTC) + dt.timedelta(minutes=minute)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts, or from tuples in column order. Missing fields are null."""
    rows = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name].names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def df_from_columns(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


@cache
def read_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def read_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(load_sql_statements()[name])
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def rows_of(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted(result, *columns):
    """Collect one column as sorted values, or several columns as sorted tuples."""
    rows = sorted(
        (tuple(row[column] for column in columns) for row in rows_of(result)),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def executed_plan_nodes(df):
    """Execute the query and return the name, text, output columns and metrics of each operator in its final plan."""
    df.collect()
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(as_java(node.children()))
            metrics = {
                name: metric.value() for name, metric in as_java(node.metrics()).items()
            }
            columns = list(node.schema().fieldNames())
            text = node.verboseStringWithOperatorId()
            nodes.append(
                SimpleNamespace(
                    name=node.nodeName(), text=text, columns=columns, metrics=metrics
                )
            )
    return nodes


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    if isinstance(value, dt.datetime):
        return 1, value if value.tzinfo else value.replace(tzinfo=dt.UTC)
    return (0,) if value is None else (1, value)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float) and not math.isnan(left):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return _sort_key(left) == _sort_key(right)


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets over the result's columns, which `expected` must also contain."""
    columns = [*result.columns, *result.columns[:1]]
    actual_rows = collect_sorted(result, *columns)
    expected_rows = collect_sorted(expected, *columns)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, left, right)
        ), f"got {dict(zip(columns, left))}\nnot {dict(zip(columns, right))}"
    assert len(actual_rows) == len(expected_rows)
