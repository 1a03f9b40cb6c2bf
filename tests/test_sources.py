from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.raw_data import BOM, to_arrow_table, write_raw_csv_folder
from tests.support import assert_same_rows, collect_sorted_rows, table
from wattscreen.errors import DataCheckError, MissingInputError
from wattscreen.operators.cleaning import clean_consumption, clean_deprivation
from wattscreen.operators.grouping import distinct_years
from wattscreen.plans import deliveries, exploration, stages
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise, materialise_step, get_checkpoint_dir
from wattscreen.runtime.session import map_concurrently
from wattscreen.sources.change_log import ChangeLog
from wattscreen.sources.csv_files import CsvFolder
from wattscreen.sources.raw import ELECTRICITY

YEARLY_SCHEMA = "name string, year int, value double"


def test_publish_overwrites_table_only_after_write_and_validation_succeed(
    spark, warehouse
):
    target_table = warehouse.table("t")
    df = table(spark, YEARLY_SCHEMA, [("a", 2023, 1.0), ("b", 2024, None)])
    target_table.publish(df, "year")

    def fail_validation(_):
        raise DataCheckError("made-up fault")

    with pytest.raises(DataCheckError):
        target_table.publish(df.limit(1), "year", check=fail_validation)
    with pytest.raises(Exception, match="made-up crash"):
        target_table.publish(
            df.withColumn("value", raise_error("made-up crash").cast("double")), "year"
        )
    assert_same_rows(target_table.read(), df)
    assert target_table.unused_versions() == []
    assert collect_sorted_rows(
        target_table.publish(target_table.read().where("year = 2023"), "year")
    ) == [("a", 2023, 1.0)]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    target_table = warehouse.table("t")
    initial_df = target_table.publish(
        table(
            spark, YEARLY_SCHEMA, [("a", 2022, 1.0), ("b", 2023, 2.0), ("c", 2024, 3.0)]
        ),
        "year",
    )
    updated_df = target_table.replace_partitions(
        table(spark, "name string, year int", [("d", 2024)]), [2023, 2024]
    )
    assert collect_sorted_rows(updated_df) == [("a", 2022, 1.0), ("d", 2024, None)]
    assert {file for file in initial_df.inputFiles() if "year=2022" in file} < set(
        updated_df.inputFiles()
    )
    with pytest.raises(DataCheckError, match="outside the partitions"):
        target_table.replace_partitions(initial_df, [2024])
    with pytest.raises(DataCheckError, match="columns"):
        target_table.replace_partitions(
            initial_df.withColumn("value", lit("text")), [2024]
        )


def test_sort_order_and_codec_apply_to_initial_and_new_partitions(spark, warehouse):
    target_table = warehouse.table("t")
    names = [f"{index * 37 % 100:02d}" for index in range(100)]
    target_table.publish(
        table(spark, YEARLY_SCHEMA, [(name, 2023, 1.0) for name in names]),
        "year",
        sort_by=["name"],
        codec="zstd",
    )
    paths = target_table.replace_partitions(
        table(spark, YEARLY_SCHEMA, [(name, 2024, 1.0) for name in names]), [2024]
    ).inputFiles()
    assert len(paths) == 6
    for file in (
        pyarrow.parquet.ParquetFile(path.removeprefix("file://")) for path in paths
    ):
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        assert file.read()["name"].to_pandas().is_monotonic_increasing


def test_uncommitted_version_is_listed_as_unused_and_never_read(spark, warehouse):
    target_table = warehouse.table("t")
    df = table(spark, YEARLY_SCHEMA, [("a", 2024, 1.0)])
    df.union(df).write.parquet((target_table.folder / "v000001").path)
    assert target_table.manifest() is None
    assert target_table.publish(df).count() == 1 and target_table.unused_versions() == [
        "v000001"
    ]


def test_change_log_compacts_segments_and_skips_replayed_batch(spark, warehouse):
    log = ChangeLog(warehouse.table("t"))
    for batch_id in [0, 1, 1, *range(2, 9)]:
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(log.table.manifest().partitions) <= 3
    assert collect_sorted_rows(log.read()) == [(row_id,) for row_id in range(9)]


def test_cleanup_only_drops_versions_written_by_the_same_instance(spark, warehouse):
    df = table(spark, YEARLY_SCHEMA, [("a", 2024, 1.0)])
    warehouse.table("t").publish(df)
    target_table = warehouse.table("t")
    for _ in range(4):
        target_table.publish(df)
    target_table.drop_own_unused_versions()
    assert target_table.unused_versions() == ["v000001", "v000004"]
    assert target_table.read().count() == 1


def test_report_round_trip_preserves_values(spark, warehouse):
    names = [
        "a, b",
        'say "hi"',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "Dŵr",
        "back\\slash",
        "#1",
        "null",
        "",
        None,
    ]
    df = table(
        spark,
        YEARLY_SCHEMA,
        [(name, None, 0.1 + 0.2 * index) for index, name in enumerate(names)]
        + [(None, None, None)],
    )
    assert collect_sorted_rows(
        warehouse.report("r").publish(df)
    ) == collect_sorted_rows(df)


def test_errors_identify_missing_tables_and_columns(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="tables/panel"):
        exploration.profile_stored_panel(warehouse)
    with pytest.raises(MissingInputError, match="electricity"):
        ELECTRICITY.read(spark, str(tmp_path))
    pyarrow.parquet.write_table(
        to_arrow_table(ELECTRICITY, []).drop_columns("num_meters"),
        ELECTRICITY.path(str(tmp_path)),
    )
    with pytest.raises(MissingInputError, match="num_meters"):
        ELECTRICITY.read(spark, str(tmp_path))


def test_rejects_panel_with_mismatched_yearly_row_counts(spark):
    df = table(spark, YEARLY_SCHEMA, [("a", 2023, 1.0), ("b", 2024, 1.0)])
    with pytest.raises(DataCheckError, match="differ"):
        stages.validate_row_counts(df, df.withColumn("year", lit(2024)))


def test_csv_and_parquet_sources_produce_the_same_tables(spark, odd_dir, tmp_path):
    raw = CsvFolder(
        spark, write_raw_csv_folder(tmp_path), {"multiLine": "true"}
    ).raw_inputs()
    assert_same_rows(clean_consumption(raw.electricity), Views(spark, odd_dir).panel)
    assert_same_rows(
        clean_deprivation(raw.deprivation), Views(spark, odd_dir).deprivation
    )


def test_yearly_file_is_discovered_recursively_and_columns_are_mapped_by_header(
    spark, tmp_path
):
    (tmp_path / "a b").mkdir()
    header = f"{BOM}Mean consumption (kWh);POSTCODE;Consumption (kWh);No. of rooms;Number of meters"
    (tmp_path / "a b" / "Electricity [2021].csv").write_text(
        f"{header}\r\n5;Q1 1AA;10;9;2\r\n\r\n7;Q1 1AB\r\n"
    )
    (tmp_path / "electricity_2021.csv").write_text("postcode\nlater in the order\n")
    assert collect_sorted_rows(
        CsvFolder(spark, str(tmp_path), {"sep": ";"}).consumption(
            2021, required=["postcode"]
        )
    ) == [
        (None, "Q1 1AA", "2", "10", "5", None, 2021),
        (None, "Q1 1AB", None, None, "7", None, 2021),
    ]


def test_reads_all_available_years(spark, tmp_path):
    folder = write_raw_csv_folder(tmp_path)
    (tmp_path / "Electricity 2025 (issued 20260301).csv").write_bytes(
        (tmp_path / "electricity_2024.csv").read_bytes()
    )
    raw = CsvFolder(spark, folder).raw_inputs()
    assert distinct_years(clean_consumption(raw.electricity)) == list(range(2019, 2026))


def test_csv_folder_reports_all_missing_inputs_in_one_error(spark, tmp_path):
    (tmp_path / "electricity_2019.csv").write_text("Postcode,Outcode\n")
    (tmp_path / "onspd.csv").write_text("pcds,lsoa11,ctry,oslaua,doterm\n")
    with pytest.raises(MissingInputError) as exc_info:
        CsvFolder(spark, str(tmp_path)).raw_inputs()
    assert all(
        fragment in str(exc_info.value)
        for fragment in ("num_meters", "'2020'", "'2024'", "rgn", "'file' and '7'")
    )


def test_deliveries_report_unreadable_years_and_unusable_lookups(
    spark, odd_dir, warehouse
):
    panel_df = deliveries.ingest_delivered_files(spark, odd_dir, warehouse.root.path)
    deliveries.link_delivered_files(spark, odd_dir, warehouse.root.path)
    assert_same_rows(warehouse.report("delivered_panel").read(), panel_df)
    assert collect_sorted_rows(
        warehouse.report("unreadable_years").read().where("delivery_id = 0"),
        "year",
        "problem",
    ) == [
        (2022, "no file"),
        (2023, "no postcode column"),
        (2024, "no postcode column"),
    ]
    assert collect_sorted_rows(warehouse.report("unusable_lookups").read()) == [
        (1, None, "no file"),
        (2, "no column for lsoa11", None),
        (3, "no file", "no file"),
    ]


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_materialise_step_keeps_result_and_deletes_its_intermediate_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    def run_step():
        intermediate_dfs.extend(
            map_concurrently(spark, materialise, [upstream_df, upstream_df])
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    upstream_df = materialise(spark.range(2))
    intermediate_dfs = []
    assert materialise_step(spark, run_step).count() == 4
    assert exists_on_disk(upstream_df) and not any(
        map(exists_on_disk, intermediate_dfs)
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
