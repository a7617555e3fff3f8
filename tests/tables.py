"""Test helpers for writing small raw tables and reading published files without Spark."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from greentally.sources.tables import SCHEMAS

INVENTORY_SCHEMA = """
    sectors_sector string, inventory_type string, category_label string, source_label string,
    district_id bigint, cy_2005_tco2e_100_yr_gwp double, cy_2012_tco2e double,
    cy_2025_tco2e_100_yr_gwp double, cy_2025_tco2e double, cy_2026_tco2e_20_yr_gwp double
"""
ALL_SCHEMAS = SCHEMAS | {"ghg_inventory": INVENTORY_SCHEMA}


class DataFolder:
    """A directory of raw Parquet tables. Columns omitted from a row are written as null."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)

    def write(self, table_name: str, rows: list[dict]) -> None:
        """Write `rows` as a single-file table, overwriting the first part file."""
        self._write(table_name, rows, 0)

    def append(self, table_name: str, rows: list[dict]) -> None:
        """Append `rows` to the table as a new part file."""
        self._write(
            table_name, rows, len(list(self.root.glob(f"{table_name}.parquet/*")))
        )

    def updated(self, dataset: str, updated_at: str | None) -> None:
        """Overwrite `dataset_metadata` with the last-updated timestamp of `dataset`."""
        row = {"dataset": dataset, "collection": "city", "data_updated_at": updated_at}
        self.write("dataset_metadata", [row])

    def _write(self, table_name: str, rows: list[dict], part_number: int) -> None:
        schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table_name]))
        table_dir = self.root / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pyarrow.Table.from_pylist(rows, schema)
        pyarrow.parquet.write_table(table, table_dir / "_incomplete")
        (table_dir / "_incomplete").replace(table_dir / f"part-{part_number}.parquet")


def report(month, borough="North", refuse=80.0, paper=20.0):
    """Build a `tonnage` row."""
    return {
        "month": month,
        "borough": borough,
        "refusetonscollected": refuse,
        "papertonscollected": paper,
    }


def make_reading(indicator_id, year, ytd_value):
    """Build an `agency_indicators` row."""
    return {"id": indicator_id, "fiscalyear": year, "acceptedvalueytd": ytd_value}


def make_filing(property_id, year=2024, **columns):
    """Build a `building_scores` row."""
    return {"property_id": property_id, "report_year": year} | columns


def make_air_value(series, period_id, value, district=1):
    """Build an `air_values` row; `series` is an (indicator_id, measure_id) pair."""
    ids = {
        "indicator_id": series[0],
        "measure_id": series[1],
        "time_period_id": period_id,
    }
    return ids | {"geo_type": "CD", "geo_id": district, "value": value}


def make_response(number, records, **overrides):
    """Build a synthetic row for the `portal_pages` fetch log."""
    body = records if isinstance(records, str) else json.dumps(records)
    ids = {"response_id": number, "extract_id": number, "dataset": "solar_projects"}
    page = {
        "page_no": 0,
        "page_count": 1,
        "fetched_at": datetime(2024, 1, 1),
        "status": 200,
    }
    return ids | page | {"body": body} | overrides


def read_csv_rows(*path_parts: str) -> list[dict]:
    """Read rows from a published CSV file, or from a directory of CSV files in path order."""
    rows, path = [], Path(*path_parts)
    for file in [path] if path.is_file() else sorted(path.rglob("*.csv")):
        with file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_geojson_documents(*path_parts: str) -> list[dict]:
    """Parse each file of a published GeoJSON layer as a single JSON document."""
    return [
        json.loads(file.read_bytes())
        for file in sorted(Path(*path_parts).rglob("*.geojson"))
    ]


def read_geojson_features(*path_parts: str) -> list[dict]:
    """Read the features of a layer published as newline-delimited GeoJSON."""
    files = sorted(Path(*path_parts).glob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
