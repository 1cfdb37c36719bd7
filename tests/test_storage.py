"""Tests for declared schemas, sinks, stored tables and temporary storage."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hubspread.plans.studies.strategy import forward_short_pnl
from hubspread.sources import files, stored_table
from hubspread.sources.schemas import SCHEMAS, SchemaError
from hubspread.sources.sinks import (
    current_version_dir,
    has_committed_version,
    superseded_folders,
    write_extract,
    write_table,
)
from hubspread.sources.stored_table import (
    PartitionSpec,
    StoredTable,
    partition_by_bucket,
)
from hubspread.sources.tables import validate_table_schemas, read_table
from hubspread.sources.workspace import materialize, get_checkpoint_dir, staged
from tests.builders import (
    NAN,
    at,
    deliver,
    make_df,
    parse_date,
    read_published_table,
    collect_sorted_rows,
)
from tests.stops import Stop, crash_before_publishing


def test_dataframe_source_is_cast_to_declared_schema(spark):
    row = ("extra", Decimal("1.5"), "2021-01-08")
    input_df = make_df(
        spark, "note string, inventory decimal(9,2), report_date string", [row]
    )
    assert collect_sorted_rows(
        read_table(spark, {"gas_inventory": input_df}, "gas_inventory")
    ) == [(parse_date("2021-01-08"), 1.5)]
    with pytest.raises(SchemaError, match="gas_inventory lacks the columns inventory"):
        read_table(
            spark, {"gas_inventory": input_df.drop("inventory")}, "gas_inventory"
        )


def test_partitioned_read_selects_declared_columns_and_converts_nan_to_null(
    spark, tmp_path
):
    inventory_df = make_df(
        spark,
        "report_date date, inventory double, year int",
        [(parse_date("2021-01-08"), NAN, 2021)],
    )
    inventory_df.write.partitionBy("year", "report_date").parquet(
        str(tmp_path / "gas_inventory.parquet")
    )
    assert collect_sorted_rows(read_table(spark, tmp_path, "gas_inventory")) == [
        (parse_date("2021-01-08"), None)
    ]


def test_schema_validation_reports_all_missing_columns_and_type_mismatches(
    spark, tmp_path
):
    prices_df = (
        make_df(spark, SCHEMAS["prices"], [])
        .drop("value")
        .withColumn("curve_id", lit("7"))
    )
    prices_df.write.parquet(str(tmp_path / "prices.parquet"))
    with pytest.raises(
        SchemaError,
        match="prices.curve_id is string, not bigint; prices lacks the column value",
    ):
        validate_table_schemas(spark, tmp_path, ["prices"])


def test_query_raises_on_missing_column_instead_of_returning_empty_result(
    spark, tmp_path
):
    for name in SCHEMAS:
        deliver(
            tmp_path,
            name,
            "all",
            [],
            **({"value": "price"} if name == "prices" else {}),
        )
    with pytest.raises(SchemaError, match="prices lacks the column value"):
        forward_short_pnl(spark, tmp_path)


def test_narrower_types_pass_validation_and_are_upcast(spark, tmp_path):
    narrow_types_df = spark.sql(
        "SELECT 7 curve_id, TIMESTAMP '2021-06-01 12:00:00Z' start_time, 1.5F value"
    )
    narrow_types_df.withColumn("loaded_at", col("start_time")).write.parquet(
        str(tmp_path / "prices.parquet")
    )
    validate_table_schemas(spark, tmp_path, ["prices"])
    assert collect_sorted_rows(
        read_table(spark, tmp_path, "prices").drop("loaded_at")
    ) == [(7, at("2021-06-01 12:00"), 1.5)]


def test_csv_extract_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (None, None, None, None),
        ("", parse_date("2021-03-14"), at("2021-03-14 02:30:00.000001"), 0.1 + 0.2),
        (
            ' Cañada, "north"\nside\\ ',
            parse_date("1900-01-01"),
            at("2021-11-07 01:00"),
            -1e-300,
        ),
    ]
    extract_df = make_df(
        spark, "name string, day date, time timestamp_ntz, value double", rows
    )
    assert (
        collect_sorted_rows(write_extract(extract_df, str(tmp_path), "extract")) == rows
    )
    headers = {
        file.read_text().partition("\n")[0]
        for file in tmp_path.glob("extract/v000001/*.csv")
    }
    assert headers == {"name,day,time,value"}


def test_overwrite_replaces_all_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_table(
        make_df(session, "market string, value int", [("DAM", 1)]),
        str(tmp_path),
        "prices",
        ["market"],
    )
    existing_paths = list(tmp_path.rglob("*"))
    stored_df = write_table(
        make_df(session, "market string, value int", [("RTM", 2)]),
        str(tmp_path),
        "prices",
        ["market"],
    )
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(
            read_published_table(spark, tmp_path, "prices"), "market", "value"
        )
        == [("RTM", 2)]
    )
    assert all(path.exists() for path in existing_paths)
    assert superseded_folders(spark, str(tmp_path), "prices") == [
        f"{tmp_path}/prices/v000001"
    ]


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    def write_and_crash():
        with pytest.raises(Stop), crash_before_publishing("_FINISHED"):
            write_table(spark.range(5), str(tmp_path), "numbers")

    write_and_crash()
    assert not has_committed_version(spark, str(tmp_path), "numbers")
    with pytest.raises(FileNotFoundError, match="no finished table numbers"):
        current_version_dir(spark, str(tmp_path), "numbers")
    write_table(spark.range(1), str(tmp_path), "numbers")
    write_and_crash()
    assert collect_sorted_rows(read_published_table(spark, tmp_path, "numbers")) == [
        (0,)
    ]
    assert superseded_folders(spark, str(tmp_path), "numbers") == [
        f"{tmp_path}/numbers/v000001"
    ]


@pytest.mark.parametrize("name", ["prices", "", "."])
def test_write_refuses_to_overwrite_unrelated_directory(spark, tmp_path, name):
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices/keep.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), name)
    assert (tmp_path / "prices/keep.txt").exists()


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    partitioned_table = StoredTable(
        spark, str(tmp_path), "id bigint", PartitionSpec("thirds", col("id") % 3)
    )
    partitioned_table.append(spark.range(6), {"first": 1})
    return partitioned_table


def test_replace_rewrites_only_target_partitions_and_can_empty_one(spark, table):
    unchanged_files = table.read(["0"]).inputFiles()
    table.replace(spark.range(7, 8), ["1", "2"], {"second": 2})
    assert collect_sorted_rows(table.read()) == [(0,), (3,), (7,)]
    assert table.read(["0"]).inputFiles() == unchanged_files
    assert table.progress() == {"first": 1, "second": 2}
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_repeated_appends_trigger_partition_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    for row_id in (6, 9, 12, 15):
        table.append(spark.range(row_id, row_id + 1), {})
    assert collect_sorted_rows(table.read(["0"])) == [
        (row_id,) for row_id in range(0, 18, 3)
    ]
    assert len(table.read(["0"]).inputFiles()) == 1


def test_partial_aggregates_are_merged_on_read_and_on_compaction(
    spark, tmp_path, monkeypatch
):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 2)
    counts_table = StoredTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        partition_by_bucket("id", 1),
        sum_counts,
    )
    for num_appends, expected_partial_rows in enumerate((1, 2, 1), start=1):
        counts_table.append(make_df(spark, counts_table.schema, [(7, 1)]), {})
        assert (
            collect_sorted_rows(counts_table.read()),
            counts_table.read_parts(["0"]).count(),
        ) == ([(7, num_appends)], expected_partial_rows)


def test_append_rejects_mismatched_partition_spec(spark, table):
    with pytest.raises(ValueError, match="divided by thirds, not by 4 buckets of id"):
        replace(table, layout=partition_by_bucket("id", 4)).append(spark.range(1), {})


def test_interrupted_update_leaves_rows_and_progress_unchanged(spark, table):
    with pytest.raises(Stop), crash_before_publishing("manifests"):
        table.replace(spark.range(7, 8), ["1"], {"second": 2})
    assert (table.read().count(), table.progress(), table.superseded_folders()) == (
        6,
        {"first": 1},
        [],
    )


def test_publish_text_refuses_to_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_materialize_uses_checkpoint_dir_and_staged_data_is_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    existing_paths = set(checkpoint_dir.iterdir())
    with staged(spark.range(3), "numbers") as staged_df:
        assert staged_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
