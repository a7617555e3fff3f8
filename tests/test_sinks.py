"""Tests for file sinks: output contents, lossless round trips and overwrite behavior."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from greentally import storage
from greentally.functions.geo import to_geojson_point
from greentally.operators.quality import in_range
from greentally.plans.buildings.export import building_csv_export
from greentally.plans.buildings.maps import building_geojson_tiles
from greentally.plans.buildings.sql import BUILDING_CSV_EXPORT, BUILDING_GEOJSON_TILES
from greentally.sinks import merged_table
from greentally.sinks.csv_files import read_csv, write_csv
from greentally.sinks.folders import replace_table, replacing_all
from greentally.sinks.geojson import read_geojson, write_feature_collections
from greentally.sinks.publish import CsvOutput, Files, LayerOutput, publish_valid_groups
from tests.comparing import assert_matches_sql
from tests.tables import read_csv_rows, read_geojson_documents, read_geojson_features

# Includes a byte-order mark and the Unicode line separator.
SPECIAL_CHARACTERS = ' a,"\\\n\r\t#\0😀' + chr(0xFEFF) + chr(0x2028)
SPECIAL_TEXT = st.none() | st.text(SPECIAL_CHARACTERS, max_size=5)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.tuples(SPECIAL_TEXT, SPECIAL_TEXT), min_size=60, max_size=100))
@example(
    texts=[(None, None), ("", ""), ('""', '"'), ("a\rb", "\r"), ("x" * 100_000, "null")]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    df = spark.createDataFrame(texts, "first string, last string").coalesce(1)
    write_csv(df, path)
    assert [tuple(row) for row in read_csv(spark, path, df.schema).collect()] == texts
    assert read_csv_rows(path) == [
        {"first": first or "", "last": last or ""} for first, last in texts
    ]


def test_export_is_partitioned_by_year_sorted_and_idempotent(spark, odd_dir, out_dir):
    building_csv_export(spark, odd_dir, out_dir)
    assert_matches_sql(
        building_csv_export(spark, odd_dir, out_dir), BUILDING_CSV_EXPORT, odd_dir
    )
    files = list(Path(out_dir, "building_filings").glob("report_year=*/*.csv"))
    assert len({file.parent for file in files}) == 5
    for file in files:
        ids = [
            int(row["property_id"]) for row in read_csv_rows(file) if row["property_id"]
        ]
        assert ids and ids == sorted(ids)


def test_layer_writes_line_delimited_geojson_or_named_feature_collection(
    spark, out_dir
):
    df = spark.createDataFrame(
        [(None, 1.0, None), ("a\n", 1.5, 2.5)], ["name", "y", "x"]
    )
    layer = LayerOutput(
        "it",
        df.select("name", to_geojson_point(F.col("y"), F.col("x")).alias("geometry")),
    )
    point = {"type": "Point", "coordinates": [2.5, 1.5]}
    features = [
        {"type": "Feature", "geometry": None, "properties": {"St. name": None}},
        {"type": "Feature", "geometry": point, "properties": {"St. name": "a\n"}},
    ]
    for file_names in ({}, {"it": "a 100% map.geojson"}):
        options = Files(file_names, {"name": "St. name"})
        layer.write(options.path(spark, out_dir, "it"), options)
        assert set(
            layer.read(options.path(spark, out_dir, "it"), options).toJSON().collect()
        ) == set(layer.rows.toJSON().collect())
    assert read_geojson_features(out_dir, "it") == features
    assert read_geojson_documents(out_dir) == [
        {"type": "FeatureCollection", "features": features}
    ]


def test_large_tile_is_written_as_single_document(spark, out_dir):
    geometry = to_geojson_point(F.lit(1.0), F.lit(2.0)).alias("geometry")
    tile = F.signum("id").cast("int").alias("tile")
    df = spark.range(100_002, numPartitions=3).select(tile, "id", geometry)
    write_feature_collections(df, out_dir, "tile.geojson", ["tile"])
    assert [
        len(document["features"]) for document in read_geojson_documents(out_dir)
    ] == [1, 100_001]
    assert read_geojson(spark, out_dir, df.schema, ["tile"]).exceptAll(df).isEmpty()


def test_writes_one_document_per_tile(spark, sample_dir, out_dir):
    index_df = building_geojson_tiles(spark, sample_dir, out_dir)
    assert len(read_geojson_documents(out_dir, "building_tiles")) == index_df.count()
    files = Path(out_dir).glob("building_tiles/tile_x=*/tile_y=*/*")
    assert {file.name for file in files} == {"tile.geojson"}
    assert_matches_sql(index_df, BUILDING_GEOJSON_TILES, sample_dir)


def test_failed_write_preserves_previous_table(spark, out_dir):
    path = f"{out_dir}/table"
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="disk full"):
        replace_table(
            spark.range(9).select(F.raise_error("disk full").cast("long")), path
        )
    assert spark.read.parquet(path).count() == 3


def test_failed_swap_rolls_back_all_tables(spark, out_dir, monkeypatch):
    paths = [f"{out_dir}/first", f"{out_dir}/second"]
    original_move = storage.move
    for path in paths:
        replace_table(spark.range(3), path)

    def fail_on_second_table(session, source, target):
        if "_staging/second" in source:
            raise OSError("refused")
        original_move(session, source, target)

    monkeypatch.setattr(storage, "move", fail_on_second_table)
    with pytest.raises(OSError, match="refused"), replacing_all(
        spark, paths
    ) as staging_paths:
        for path in staging_paths:
            spark.range(9).write.parquet(path)
    assert [spark.read.parquet(path).count() for path in paths] == [3, 3]


@pytest.mark.parametrize("size", [3, 1_000_001])
def test_csv_layout_does_not_depend_on_size(spark, out_dir, size):
    df = spark.range(size - 1, -1, -1, numPartitions=3)
    CsvOutput("ids", df, ["id"]).write(f"{out_dir}/summary", Files())
    large_output = CsvOutput("ids", df, ["id"], is_summary=False)
    large_output.write(f"{out_dir}/parts", Files())
    large_output.write(f"{out_dir}/flat.csv", Files({"ids": "flat.csv"}))
    expected = "".join(f"{line}\n" for line in ["id", *range(size)])
    for name in ("summary/ids.csv", "flat.csv"):
        assert Path(out_dir, name).read_text() == expected
    assert {file.name[:5] for file in Path(out_dir, "parts").glob("*.csv")} == {"part-"}


def test_row_numbers_are_consecutive_across_partitions(spark, out_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output = CsvOutput("ids", spark.range(500, 0, -1), ["id"], is_summary=False)
    options = Files({"ids": "flat.csv"}, {"row_no": ""}, row_numbers=True)
    output.write(f"{out_dir}/flat.csv", options)
    assert read_csv_rows(out_dir) == [
        {"": str(n), "id": str(n + 1)} for n in range(500)
    ]
    assert output.read(f"{out_dir}/flat.csv", options).first() == (1,)


def test_validates_large_number_of_groups(spark, out_dir):
    df = spark.range(10_001).withColumn("value", F.col("id") * 1.0)
    output = CsvOutput("groups", df, ["id", "value"], is_summary=False)
    result_df = publish_valid_groups(
        output, in_range("value", (7, 8)), out_dir, Files()
    )
    assert result_df.filter("published").count() == 2
    assert read_csv_rows(out_dir, "groups") == [{"value": "7.0"}, {"value": "8.0"}]
    assert spark.read.parquet(f"{out_dir}/_rejected/groups").count() == 9_999


def test_replace_table_backs_up_previous_version(spark, out_dir):
    replace_table(spark.range(3), f"{out_dir}/table")
    assert replace_table(spark.range(5), f"{out_dir}/table").count() == 5
    (backup_path,) = Path(out_dir, "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_merged_table_compacts_batches_and_skips_duplicates(
    spark, out_dir, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(merged_table, "FAN_IN", 2)
    table = merged_table.MergedTable(spark, out_dir, sum_by_id)
    seen = set()
    assert not table.exists()
    for size in [1, 2, 2, 3, 4, 1, 5, 6, 7]:
        batch_df = spark.range(size).withColumn("n", F.lit(1).cast("long"))
        assert table.merge(batch_df, f"day-{size}") == (size not in seen)
        seen.add(size)
        assert dict(table.read().collect()) == {
            key: len(seen) - key for key in range(len(seen))
        }
    active_batches = {
        Path(file).parent.name.split("-", 2)[2] for file in table.read().inputFiles()
    }
    assert active_batches == {"day-4", "day-6", "day-7"}
    assert {
        file.parent.name[22:] for file in Path(out_dir).rglob("*.parquet")
    } == active_batches


def test_merged_table_retains_files_from_previous_runs(spark, out_dir):
    for batch_id in "abc":
        table = merged_table.MergedTable(spark, out_dir, lambda df: df, is_small=True)
        table.merge(spark.range(1), batch_id)
    assert spark.read.parquet(f"{out_dir}/_superseded/a/rows").count() == 1
    assert not table.merge(spark.range(1), "a") and table.read().count() == 3


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="stopped"), storage.Scratch(spark) as scratch:
        (file,) = scratch.table(spark.range(1, numPartitions=1)).inputFiles()
        assert storage.exists(spark, file)
        raise OSError("stopped")
    assert not storage.exists(spark, file) and storage.exists(
        spark, storage.shared_folder(spark)
    )


def make_fake_session(master: str, conf: dict):
    """Build a SparkSession stub with only the attributes that `shared_folder` uses."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.output_path(session, None, "x").startswith("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_fake_session(master, {}))


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(storage.shared_folder(make_fake_session("local[2]", {}))).parent
        == tmp_path
    )
