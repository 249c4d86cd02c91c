"""Parquet and catalog sources, and the shared directory for intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit

from playtally.jobs.merging import write_partitioned_log
from playtally.schemas import LOGIN, LOGIN_BY_DAY, REGISTER, TableSpec
from playtally.session import materialize, new_work_dir, overridden, get_shared_dir
from playtally.sources.catalog import CatalogDatabase
from playtally.sources.parquet import Folder
from playtally.sources.stores import SchemaError
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import create_df, login, make_registration
from tests.work import measured_work


@pytest.fixture
def logins(spark):
    return create_df(
        spark, LOGIN, [login(2**40, "2024-03-10 02:30:00.5"), login(None, None, None)]
    )


def to_alternate_schema(logins):
    """Return the same logins with uppercase column names, different types and an extra column."""
    utc_string = concat(col("created_dt").cast("string"), lit("Z"))
    cast_df = logins.withColumns(
        {
            "id": col("id").cast("int"),
            "uid": col("uid").cast("decimal(20,0)"),
            "created_dt": utc_string.cast("timestamp"),
            "note": lit("unused"),
        }
    )
    return cast_df.select(
        [col(name).alias(name.upper()) for name in cast_df.columns[::-1]]
    )


@pytest.mark.parametrize("stored_times", ["INT96", "TIMESTAMP_MICROS"])
def test_folder_casts_compatible_columns(spark, target, logins, stored_times):
    with overridden(spark, {"spark.sql.parquet.outputTimestampType": stored_times}):
        to_alternate_schema(logins).write.parquet(target.path("visits"))
    actual_df = Folder(spark, target.root, {"log_login": "visits"}).read(LOGIN)
    assert actual_df.dtypes == logins.dtypes
    assert_rows_equal(actual_df, collect_rows(logins))


def test_catalog_casts_compatible_columns(spark, logins):
    to_alternate_schema(logins).write.saveAsTable("default.visits")
    actual_df = CatalogDatabase(spark, "default", {"log_login": "visits"}).read(LOGIN)
    assert actual_df.dtypes == logins.dtypes
    assert_rows_equal(actual_df, collect_rows(logins))


def test_missing_table_raises_schema_error(spark, target):
    for source in (target, CatalogDatabase(spark, "default")):
        with pytest.raises(SchemaError, match="there is no table"):
            source.read(LOGIN)


def test_schema_error_lists_all_invalid_columns(target, logins):
    target.save(
        LOGIN.name, logins.drop("os_code").withColumn("uid", col("uid").cast("double"))
    )
    with pytest.raises(
        SchemaError, match="os_code is missing; column uid is double, not bigint"
    ):
        target.read(LOGIN)


def test_intermediate_results_are_stored_in_shared_dir(spark, logins):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_work_dir(spark).startswith(shared_dir)
    assert_rows_equal(materialize(logins), collect_rows(logins))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overridden_conf_is_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_single_file_catalog_table_ignores_sibling_files(spark, source_with):
    source = source_with(
        log_login=[login(1, "2024-03-14")],
        log_register=[make_registration(1, "2024-03-14")],
    )
    spark.catalog.createTable("default.single_file", source.path(LOGIN.name), "parquet")
    actual_df = CatalogDatabase(spark, "default", {LOGIN.name: "single_file"}).read(
        LOGIN
    )
    assert_rows_equal(actual_df, collect_rows(source.read(LOGIN)))


def test_validation_reads_only_footers_for_valid_files_without_timestamps(
    spark, target
):
    df = create_df(spark, LOGIN, [login(uid, "2024-03-01") for uid in range(1000)])
    write_partitioned_log(df, LOGIN_BY_DAY, target)
    with measured_work(spark) as metrics:
        target.read(TableSpec(LOGIN.name, df.drop("created_dt").schema))
    assert metrics.rows_read == 0


def test_low_precision_decimal_accepts_values_up_to_its_maximum(spark, target):
    df = create_df(spark, LOGIN, [login(uid, None) for uid in range(100)]).coalesce(1)
    target.save(LOGIN.name, df.withColumn("uid", col("uid").cast("decimal(2,0)")))
    assert_rows_equal(target.read(LOGIN), collect_rows(df))
