"""Builders for small input tables. All rows, including malformed lines, are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playtally import schemas
from playtally.schemas import TableSpec

INPUT_SPECS = (
    schemas.LOGIN,
    schemas.REGISTER,
    schemas.LOGOUT,
    schemas.LATE_LOGIN,
    schemas.REGISTER_CHANGES,
    schemas.LOGIN_LINES,
    schemas.REGISTER_LINES,
    schemas.JOB_RUNS,
    schemas.COUNTRIES,
    schemas.ERASURE_REQUESTS,
)


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, returning ``None`` for missing or empty input."""
    return datetime.fromisoformat(text) if text else None


def on(text: str) -> date:
    """Parse an ISO date."""
    return date.fromisoformat(text)


def _make_log_row(uid: int | None, timestamp: str | None, **fields: object) -> dict:
    defaults = {"id": 1, "item_id": 0, "env_code": "prd", "game_id": "g1"}
    return {**defaults, "uid": uid, "created_dt": parse_timestamp(timestamp), **fields}


def login(
    uid: int | None,
    timestamp: str | None,
    os_code: str | None = "AOS",
    **fields: object,
) -> dict:
    """Build a login row for game ``g1`` in ``prd``, unless overridden by ``fields``."""
    return _make_log_row(uid, timestamp, os_code=os_code, **fields)


def make_registration(
    uid: int | None,
    timestamp: str | None,
    country_code: str | None = "KR",
    **fields: object,
) -> dict:
    """Build a registration row for game ``g1`` in ``prd``, unless overridden by ``fields``."""
    return _make_log_row(uid, timestamp, country_code=country_code, **fields)


def make_change(
    change_id: int, change_type: str | None, timestamp: str | None, row: dict
) -> dict:
    """Build a CDC record for the registration ``row``."""
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": parse_timestamp(timestamp),
        **row,
    }


def _to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the table's schema."""
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.schema)


def write_file(path: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Write ``rows`` to a single Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for spec in INPUT_SPECS:
        write_file(data_dir / f"{spec.name}.parquet", spec, tables.get(spec.name, ()))
    return str(data_dir)


# Dates on window, year and daylight saving boundaries, plus outliers far from the reporting period.
_DAYS = """
    1969-12-31 2023-10-31 2023-12-25 2023-12-31 2024-01-01 2024-01-31 2024-02-29 2024-03-01
    2024-03-08 2024-03-09 2024-03-10 2024-03-14 2024-03-15 2024-03-16 2024-03-25 2024-03-28
    2024-03-30 2024-03-31 2024-04-01 2036-02-07
""".split()
# Times exactly on, or one microsecond from, day, hour and session boundaries.
_TIMES = """
    00:00:00 00:30:00 01:00:00.000001 01:30:00 02:00:00 02:30:00 02:59:59.999999 03:00:00
    07:30:00 15:00:00 18:15:00 18:29:59.999999 23:30:00 23:59:59.999999
""".split()
# Column name -> (common values, rare values).
_VALUES = {
    "env_code": (["prd"], ["stg", "stg", "PRD", "prd ", "", None]),
    "game_id": (
        ["g1", "g1", "g2", "g3"],
        ["G1", " g1", "게임", "\U0001f3ae", "ｇ", "", None],
    ),
    "os_code": (
        ["AOS", "IOS", "WIN"],
        [
            "",
            "null",
            r"\N",
            "a|b",
            '"q",',
            "\\",
            r"\134",
            "a\nb",
            "a\r",
            "x" * 5000,
            None,
        ],
    ),
    "country_code": (
        ["KR", "US", "IN", "NA"],
        ["XX", "kr", "KR ", "NP", "ZZ", "QQ", "", None],
    ),
    "uid": (range(1, 60), [0, -1, 2**40, 2**63 - 1, -(2**63), None, None]),
}
_COUNTRIES = [
    ("KR", "asia", "Asia/Seoul"),
    ("IN", "asia", "Asia/Kolkata"),
    ("NP", None, "Asia/Kathmandu"),
    ("US", "america", "America/Los_Angeles"),
    ("NA", "africa", None),
    ("QQ", "africa", "Nowhere/Land"),
    ("XX", "other", "+09:00"),
]
_BAD_NUMBERS = ["", " 7", "7 ", "+7", "7.0", "1e3", "٧", "-", "9223372036854775808"]
_BAD_TIMES = [
    "",
    "2024-04-02",
    "2024-04-02T10:00:00",
    "2024-02-30 10:00:00",
    "2024-04-02 24:00:00",
    "2024-04-02 10:00:60",
    "2024-04-02 10:00:00.",
    "2024-04-02 10:00:00.1234567",
    "2024-04-02 10:00:00\r",
]
_SHARED_UID = 7


def _generate_random_rows(rng: Random, spec: TableSpec, count: int) -> list[dict]:
    def sample_value(name: str) -> object:
        common, rare = _VALUES[name]
        return rng.choice(rare if rng.random() < 0.12 else common)

    def generate_row() -> dict:
        day_index = rng.randrange(len(_DAYS))
        timestamp = (
            f"{_DAYS[day_index]} {rng.choice(_TIMES)}" if rng.random() < 0.97 else None
        )
        fields = {
            name: sample_value(name) for name in _VALUES if name in spec.column_names
        }
        if rng.random() < 0.25:
            fields["uid"] = _SHARED_UID
        row_id = 20 * day_index + rng.randrange(-30, 30)
        return {
            "id": row_id,
            "item_id": rng.choice([0, None]),
            "created_dt": parse_timestamp(timestamp),
            **fields,
        }

    rows = [generate_row() for _ in range(count)]
    return rows + rng.choices(rows, k=count // 10)


def _to_staged_lines(rng: Random, spec: TableSpec, rows: Sequence[dict]) -> list[dict]:
    def generate_line(row: dict) -> str:
        fields = [
            r"\N" if row[name] is None else str(row[name]) for name in spec.column_names
        ]
        match rng.randrange(20):
            case 0:
                fields = fields[: rng.randrange(len(fields))]
            case 1:
                fields[0] = r"\N"
            case 2 | 3:
                fields[rng.choice([0, 1, 5])] = rng.choice(_BAD_NUMBERS)
            case 4 | 5:
                fields[6] = rng.choice(_BAD_TIMES)
        return "|".join(fields).replace("\n", " ")

    return [
        {
            "line_id": line_id,
            "file_name": f"{spec.name}/{line_id % 3}.txt",
            "raw_line": generate_line(row),
        }
        for line_id, row in enumerate(rows)
    ]
