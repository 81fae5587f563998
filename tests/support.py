"""Shared helpers for building test data and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, time
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.operators.skew import HOT_GROUP_ROWS_SETTING

# Force large-scale code paths on small tables: no automatic broadcast joins, multiple tasks, and skew handling.
CLUSTER_LIKE_CONF = {
    HOT_GROUP_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

_id_counter = itertools.count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_quote(route: str, pull_date: str, price: str | int, **overrides) -> dict:
    """Build a price history row for a route such as ``"BOS-MIA"``."""
    origin, destination = route.split("-")
    day = date.fromisoformat(pull_date)
    row = {
        "quote_id": next(_id_counter),
        "origin_airport_cd": origin,
        "destination_airport_cd": destination,
        "date_departure_key": 20240301,
        "date_return_key": overrides.get("date_departure_key", 20240301),
        "quote_price": Decimal(price),
        "direct_flight": True,
        "quote_datetime": datetime.combine(day, time(6), UTC),
        "date_of_api_pull_key": day,
        "deep_link": f"https://book.example/{route}/{price}",
    }
    return row | overrides


def offer(
    route: str, departure_time: str, arrival_time: str, price: str | int, **overrides
) -> dict:
    """Build an offer feed row whose local date defaults to the UTC departure date."""
    home, destination = route.split("-")
    row = {
        "offer_id": next(_id_counter),
        "home_airport": home,
        "destination_airport": destination,
        "local_date": parse_utc(departure_time).date(),
        "departs_at": parse_utc(departure_time),
        "arrives_at": parse_utc(arrival_time),
        "price": Decimal(price),
        "legs": [{"fly_from": home, "fly_to": destination, "airline": "XX"}],
        "seen_at": parse_utc("2024-02-27 09:00"),
    }
    return row | overrides


def itinerary(route: str = "BOS-MIA", price: object = 50, **overrides) -> dict:
    """Build an itinerary that departs on Monday 2024-03-04 at 01:00 UTC by default."""
    origin, destination = route.split("-")
    defaults = {
        "flyFrom": origin,
        "flyTo": destination,
        "dTimeUTC": 1709514000,
        "aTimeUTC": 1709524800,
    }
    return (
        defaults
        | {"price": price, "deep_link": f"https://book.example/{route}", "route": [{}]}
        | overrides
    )


def answer(*itineraries: object) -> str:
    return json.dumps({"search_id": "made-up", "data": itineraries})


def make_landed_file(path: str, body: str, landed_at: str = "2024-02-29 01:00") -> dict:
    return {"file_path": path, "landed_at": parse_utc(landed_at), "body": body}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def run_duckdb(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB on the Parquet tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        rows = [
            [v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row]
            for row in result.fetchall()
        ]
        return list(result.columns), _sort_rows(rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the column names and rows match the DuckDB result, and return the row count."""
    columns, expected = run_duckdb(sql, data_dir)
    actual = collect_sorted_rows(df)
    assert df.columns == columns, f"{df.columns} != {columns}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    return len(actual)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_metrics(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Run a query and return ``metric`` for each node in its final plan whose name starts with ``node_prefix``."""
    df.collect()
    metric_values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_prefix):
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
    return metric_values


class Interrupted(Exception):
    """Raised to simulate a job being killed externally."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch,
    owner: object,
    name: str,
    call_no: int = 1,
    after: bool = False,
) -> None:
    """Patch a function to raise ``Interrupted`` just before or after its n-th call. Other calls run normally."""
    original: Callable = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted

    monkeypatch.setattr(owner, name, wrapper)


def table(spark: SparkSession, rows: Iterable[dict | tuple], schema: str) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            repr(round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    normalized = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
