"""Ready-to-run queries: each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the input tables as Parquet. Queries that write output use ``out_dir``,
by default a new directory under ``spark.checkpoint.dir``, and return the written data. Dates
default to the November 2023 to March 2024 season.

If a query with default arguments can be expressed in plain SQL, ``sql/`` holds the equivalent
DuckDB statement under the query's name. The tests compare the two results.
"""

from importlib import resources


def get_expected_sql(name: str) -> str:
    """Return the reference SQL that produces the expected result of the query ``name``."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
