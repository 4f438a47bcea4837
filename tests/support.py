"""Helpers for building small synthetic inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.schemas import FEATURE_WEIGHTS, TABLE_SCHEMAS

START = datetime(2024, 3, 18, 0, 4, tzinfo=UTC)
ABSENT = object()

# Synthetic trade; the banks and symbol are fictitious.
TRADE = {
    "trade_date": "2024-03-18",
    "trade_time": "2024-03-18T00:03:59.500Z",
    "party": "AAAAXX11",
    "counterparty": "BBBBXX22",
    "ccp": None,
    "exchange": "TST",
    "symbol": "ODD.ZZ",
    "currency": "USD",
    "side": "B",
    "type": "Equity",
    "category": "Testing",
    "price": 12.5,
    "volume": 100,
    "unit": "USD",
    "country": "Testland",
    "exchange_weight": "0.84083084",
    "party_weight": "0.65065065065",
    "country_weight": "0.84101115116",
    "currency_weight": "0.85083068",
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def trade_json(features=None, **overrides) -> str:
    fields = TRADE | dict(zip(FEATURE_WEIGHTS, features or ())) | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def message(
    message_id: int, value: str | None, seconds: float = 0, topic: str = "trades"
) -> dict:
    return {
        "message_id": message_id,
        "topic": topic,
        "partition_no": 0,
        "offset_no": message_id,
        "arrival_time": at(seconds),
        "value": value,
    }


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def frame(spark, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records))


def append_to_table(tables_dir: Path, name: str, records: list[dict]) -> str:
    """Write records to a new Parquet file in the table directory and return the directory path."""
    table_path = Path(tables_dir) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, records),
        table_path / f"{len(list(table_path.iterdir())):03}.parquet",
    )
    return str(table_path)


def stored(tables_dir, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def connect_duckdb(tables_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        value = list(value.values())
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, list):
        return f"[{','.join(map(_sort_key, value))}]"
    return f"{round(value, 12) + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-14)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=lambda row: (_sort_key(row), repr(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir, sql: str) -> None:
    cursor = connect_duckdb(tables_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(collect_records(df), cursor.fetchall())


def delete_last_commits(root_dir: Path) -> None:
    """Simulate a crash between output write and checkpoint commit for each query under ``root_dir``."""
    for commits_dir in Path(root_dir).glob("**/progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def failing_write(*parts: str):
    """Inject a failure after a write to a path containing all ``parts``; expect the block to raise."""

    def inject_failure(write):
        def wrapper(writer, path, *args, **kwargs):
            write(writer, path, *args, **kwargs)
            if all(part in path for part in parts):
                raise OSError("an outage made up for the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="outage made up"
    ):
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, name, inject_failure(getattr(DataFrameWriter, name))
            )
        yield
