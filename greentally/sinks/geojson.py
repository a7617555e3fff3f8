"""GeoJSON point layers: one feature per row, with columns other than `geometry` as properties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally.sinks.single_files import write_single_file

_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"


def write_features(df: DataFrame, path: str) -> None:
    """Write newline-delimited GeoJSON to a new folder. Each task writes its own partition."""
    df.select(_build_feature(df).alias("it")).select("it.*").write.json(
        path, ignoreNullFields=False
    )


def write_feature_collections(
    df: DataFrame, path: str, name: str, tile_by: Sequence[str] = ()
) -> None:
    """Write a single FeatureCollection file `name` per layer or tile, regardless of size."""
    line = F.concat(
        F.lit(","),
        F.to_json(_build_feature(df, tile_by), {"ignoreNullFields": "false"}),
    )
    writer = df.select(*tile_by, line).write.partitionBy(*tile_by)
    framing = {"header": f"{_OPENING}\n", "separator": ",", "footer": f"{_CLOSING}\n"}
    write_single_file(df.sparkSession, writer.text, path, name, **framing)


def read_geojson(
    spark: SparkSession, path: str, schema: StructType, tile_by: Sequence[str] = ()
) -> DataFrame:
    """Read a layer with `schema`. Both layouts have one feature per line and are splittable."""
    properties_schema = StructType(
        [f for f in schema if f.name not in ("geometry", *tile_by)]
    )
    feature_schema = StructType([schema["geometry"]]).add(
        "properties", properties_schema
    )
    lines_df = spark.read.text(path, lineSep="\n")
    # Tile keys come from partition folder names, so a layer without tiles lacks those columns.
    tile_keys = {
        name: F.col(name) if name in lines_df.columns else F.lit(None)
        for name in tile_by
    }
    tile_columns = (
        key.cast(schema[name].dataType).alias(name) for name, key in tile_keys.items()
    )
    feature = F.from_json(
        F.ltrim("value", F.lit(",")), feature_schema, {"mode": "FAILFAST"}
    )
    return (
        lines_df.filter(~F.col("value").isin(_OPENING, _CLOSING))
        .select(*tile_columns, F.inline(F.array(feature)))
        .select(*tile_by, "geometry", "properties.*")
        .select(*(f"`{name}`" for name in schema.names))
    )


def _build_feature(df: DataFrame, tile_by: Sequence[str] = ()) -> Column:
    property_columns = (
        f"`{name}`" for name in df.columns if name not in ("geometry", *tile_by)
    )
    feature_type = F.lit("Feature").alias("type")
    return F.struct(
        feature_type, "geometry", F.struct(*property_columns).alias("properties")
    )
