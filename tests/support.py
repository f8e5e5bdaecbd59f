"""Helpers to build test tables and compare results. All people and passwords are fictional."""

import hashlib
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from circulation.schema import TABLES
from circulation.sources.tables import load_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(19,4)": pa.decimal128(19, 4),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(10,4)": Decimal,
    "decimal(19,4)": Decimal,
}
_STDOUT_LOCK = Lock()

SALT = "0A1B2C3D-0000-4000-8000-00000000000F"


def digest(password, salt):
    if password is None or salt is None:
        return None
    return hashlib.sha512((password + salt.upper()).encode("utf-16-le")).digest()


def make_person(number, **values):
    return {
        "username": f"user{number}",
        "salt": SALT,
        "first_name": f"First{number}",
        "last_name": f"Last{number}",
        "address_1": str(number),
        "postcode": "ZZ1 1ZZ",
        "dob": "1990-01-01",
        "email": f"user{number}@example.com",
        "date_joined": "2020-01-01",
    } | values


def member(member_id, **values):
    password_hash = digest(f"secret{member_id}", SALT)
    return (
        make_person(member_id, member_id=member_id, password_hash=password_hash)
        | values
    )


def make_member_request(seq, **values):
    return make_person(1000 + seq, seq=seq, plain_password=f"secret{seq}") | values


def item(item_id, **values):
    return {
        "item_id": item_id,
        "item_title": f"Title {item_id}",
        "item_type": "Book",
        "author": "An Author",
        "year_of_publication": "2000-01-01",
        "date_added": "2010-01-01",
        "current_status": "Available",
    } | values


def arrow_table(table_name, rows):
    """Build from dicts or tuples, parsing date and decimal strings. Missing fields are null."""
    fields = TABLES[table_name].fields
    columns = TABLES[table_name].columns
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]

    def build_column(field):
        parse = _STRING_PARSERS.get(field.type, str)
        values = [row.get(field.name) for row in records]
        parsed_values = [
            parse(value) if isinstance(value, str) else value for value in values
        ]
        return pa.array(parsed_values, _ARROW_TYPES[field.type])

    return pa.table({field.name: build_column(field) for field in fields})


def create_df(spark, table_name, rows):
    """Create a DataFrame with the declared schema of `table_name`."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name].ddl)


def create_df_from_columns(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def append_table_file(root, table_name, rows):
    """Write `rows` as a new Parquet file in the table's directory."""
    table_dir = Path(root) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(root, **tables):
    """Write all declared tables under `root`. Omitted tables are written empty."""
    for name in TABLES:
        append_table_file(root, name, tables.get(name, []))
    return str(root)


def read_rows(root, table_name):
    return pq.read_table(Path(root) / f"{table_name}.parquet").to_pylist()


def load_rows(spark, root, table_name):
    """Return a table's rows as a downstream job would read them, including inherited rows."""
    return load_table(spark, str(root), table_name).toArrow().to_pylist()


def read_tables(root):
    return {name: read_rows(root, name) for name in TABLES}


def query_duckdb(root, sql, tables=TABLES):
    """Run a DuckDB query over the tables under `root` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(Path(root) / f"{name}.parquet"))
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df):
    return [row.asDict() for row in df.collect()]


def values(df, *columns):
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(rows)


def collect_as_map(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def get_query_plan(df):
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_same_rows(actual, expected):
    """Assert two lists of dicts match as multisets, comparing floats to 9 significant digits."""

    def to_multiset(rows):
        return Counter(
            frozenset(
                (k, f"{v:.9g}" if isinstance(v, float) else v) for k, v in row.items()
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra, missing = (
        [dict(row) for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"


def assert_no_passwords(directory):
    files = [path for path in Path(directory).rglob("*.parquet") if path.is_file()]
    assert files
    for path in files:
        assert "plain_password" not in str(pq.read_schema(path)), path
