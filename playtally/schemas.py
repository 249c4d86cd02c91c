"""Schemas of the input logs and the published metric tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
UTC_TIME = TimestampNTZType()

# Keys identifying a game in one environment, and a user's account in that game.
GAME_KEYS = ("env_code", "game_id")
ACCOUNT_KEYS = (*GAME_KEYS, "uid")
GAME_KEY_TYPES = {"env_code": STRING, "game_id": STRING}
ACCOUNT_KEY_TYPES = {**GAME_KEY_TYPES, "uid": BIGINT}
# Keys identifying a game's user across environments. Retention is tracked at this grain.
PLAYER_KEYS = ("game_id", "uid")
# The same keys, ordered for joins and windows. Spark sorts by a prefix of the first column and
# compares whole rows only on a tie, so the highest-cardinality column must come first.
ACCOUNT_SHUFFLE_KEYS = ["uid", *GAME_KEYS]
PLAYER_SHUFFLE_KEYS = ["uid", "game_id"]

# Placeholder code for logins with no known country.
UNKNOWN_COUNTRY = "XX"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Name, schema, key and partitioning of a table.

    Attributes:
        name: Default name of the table in a folder, catalog or warehouse.
        schema: Columns in their declared order.
        key: Primary key columns; empty for logs, which may contain duplicates.
        stored_by: Date or integer partition column.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    stored_by: str | None = None

    @property
    def column_names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def count_column(self) -> str:
        """The name of a metric table's only non-key column."""
        (name,) = set(self.column_names) - set(self.key)
        return name

    def extended(
        self, name: str, stored_by: str | None = None, **extra_columns: DataType
    ) -> TableSpec:
        """Return a new table spec with ``extra_columns`` appended to this schema."""
        schema = StructType([*self.schema, *columns(**extra_columns)])
        return replace(self, name=name, schema=schema, stored_by=stored_by)

    def without_day(self) -> TableSpec:
        """Return a copy of this spec without the partition column."""
        fields = [field for field in self.schema if field.name != self.stored_by]
        return replace(self, schema=StructType(fields), stored_by=None)


def _build_log_schema(dimension_column: str) -> StructType:
    return columns(
        id=BIGINT,
        item_id=BIGINT,
        env_code=STRING,
        game_id=STRING,
        **{dimension_column: STRING},
        uid=BIGINT,
        created_dt=UTC_TIME,
    )


LOGIN = TableSpec("log_login", _build_log_schema("os_code"))
REGISTER = TableSpec("log_register", _build_log_schema("country_code"))
LOGOUT = TableSpec(
    "log_logout", columns(id=BIGINT, **ACCOUNT_KEY_TYPES, created_dt=UTC_TIME)
)

# A log may be partitioned by one of these columns, enabling partition pruning on date filters.
DATE_PARTITION_COLUMNS = ("login_date", "register_date")
LOGIN_BY_DAY = LOGIN.extended(LOGIN.name, stored_by="login_date", login_date=DATE)
REGISTER_BY_DAY = REGISTER.extended(
    REGISTER.name, stored_by="register_date", register_date=DATE
)

LATE_LOGIN = LOGIN.extended("login_late", arrived_at=UTC_TIME)
REGISTER_CHANGES = TableSpec(
    "register_changes",
    StructType(
        [
            *columns(change_id=BIGINT, change_type=STRING, changed_at=UTC_TIME),
            *REGISTER.schema,
        ]
    ),
)

ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    columns(request_id=BIGINT, uid=BIGINT, requested_at=UTC_TIME),
    key=("request_id",),
)

_STAGED_LINES_SCHEMA = columns(line_id=BIGINT, file_name=STRING, raw_line=STRING)
LOGIN_LINES = TableSpec("login_unload", _STAGED_LINES_SCHEMA, key=("line_id",))
REGISTER_LINES = TableSpec("register_unload", _STAGED_LINES_SCHEMA, key=("line_id",))

JOB_RUNS = TableSpec(
    "job_runs",
    columns(run_id=BIGINT, job_name=STRING, started_at=UTC_TIME, run_state=STRING),
    key=("run_id",),
)
COUNTRIES = TableSpec(
    "countries",
    columns(country_code=STRING, market=STRING, time_zone=STRING),
    key=("country_code",),
)

DAU = TableSpec(
    "dau",
    columns(
        env_code=STRING,
        game_id=STRING,
        login_date=DATE,
        country_code=STRING,
        os_code=STRING,
        login_count=BIGINT,
    ),
    key=(*GAME_KEYS, "login_date", "country_code", "os_code"),
    stored_by="login_date",
)
WAU = TableSpec(
    "wau",
    columns(
        env_code=STRING,
        game_id=STRING,
        country_code=STRING,
        os_code=STRING,
        login_start_date=DATE,
        login_end_date=DATE,
        login_count=BIGINT,
    ),
    key=(*GAME_KEYS, "country_code", "os_code", "login_start_date", "login_end_date"),
    stored_by="login_end_date",
)
MAU = replace(WAU, name="mau")
NRU = TableSpec(
    "nru",
    columns(
        env_code=STRING,
        game_id=STRING,
        country_code=STRING,
        register_date=DATE,
        register_count=BIGINT,
    ),
    key=(*GAME_KEYS, "country_code", "register_date"),
    stored_by="register_date",
)
RETENTION = TableSpec(
    "retention",
    columns(
        game_id=STRING, env_code=STRING, reg_date=DATE, ret_count=BIGINT, curr_date=DATE
    ),
    key=("game_id", "env_code", "reg_date", "curr_date"),
    stored_by="curr_date",
)
