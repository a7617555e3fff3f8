"""Small edge-case tables with nulls, ties, duplicates and invalid values. All data is synthetic."""

import json
import random
from datetime import date, datetime

from tests.tables import DataFolder

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "É",
    "😀",
    'say "hi", \\ok',
    "1\n2",
    "cr\rlf\r\n",
    "#x",
    "\t",
]
NUMBERS = [
    "12",
    " 7 ",
    "1e2",
    "-.5",
    "+3.",
    "85",
    "100",
    "99",
    "9",
    "70.0",
    "55",
    "0",
    "-1",
]
INVALID_NUMBERS = [
    "NA",
    "",
    "1,234",
    "1d",
    "NaN",
    "12%",
    "1e999",
    "Infinity",
    "5\n",
    "\t5",
    "0x10",
]
TIMES = [
    datetime(2017, 7, 31, 23, 59),
    datetime(2017, 8, 1),
    datetime(2024, 12, 31, 12, 0, 0, 5),
]
ISO_TEXTS = [
    *(
        "2020-05-01",
        "2021-01-01T00:00:00.000",
        "2021-01-01T00:30:00+0100",
        "2019-03-10T02:30:00",
    ),
    *(
        "2022-06-30T23:00:00.5-05:00",
        "2026-01-01T00:00:00Z",
        "2023-02-30",
        "2023-1-1",
        "",
        "soon",
    ),
    *(
        "2021-01-01 00:00:00",
        "2021-01-01T24:00:00",
        "2021-01-01T00:00:00.1234567",
        "2021-01-01Z",
    ),
]
COUNTIES = ["KINGS", "QUEENS", "Kings", "new york", "BRONX ", "ALBANY"]
# Clusters of points tens to hundreds of metres apart, including at the pole and the antimeridian.
LATITUDES = [40.7, 40.7004, 40.7013, 40.7052, 40.92, 0.0, -0.001, 89.9996, 91.0]
LONGITUDES = [-74.0, -74.0007, -74.0031, -73.7, 0.0, 179.9997, -179.9999, 181.0]
AIR_SERIES = [
    (2023, 1425),
    (2024, 1428),
    (2027, 1435),
    (2023, 1428),
    (9, 7),
    (9, 8),
    (9, None),
]

COLUMN_VALUES = {
    "vehicles": {
        "vin": ["", "UNKNOWN", "v1", "V1", "V2", "V3", "1" * 17, "1" * 17 + "\n"],
        "record_type": ["VEH", "VEH", "VEH", "BOAT", "veh"],
        "county": COUNTIES,
        "zip": ["00001", "1", "2"],
        "model_year": [2020, 2024],
        "make": TEXTS,
        "body_type": ["VAN", "SEDAN"],
        "unladen_weight": [-1, 0, 3000, 4000],
        "fuel_type": ["ELECTRIC", "ELECTRIC", "GAS", "DIESEL", "electric ", "COAL"],
        "reg_valid_date": [date(2010, 1, 1), date(2020, 12, 31), date(2025, 1, 1)],
        "reg_expiration_date": [
            date(2020, 12, 30),
            date(2020, 12, 31),
            date(9999, 12, 31),
        ],
    },
    "building_scores": {
        "property_id": list(range(40)),
        "parent_property_id": [*range(44), *[None] * 150],
        "report_year": [2020, 2022, 2023, 2024, 2024],
        "energy_star_score": [
            *NUMBERS,
            *INVALID_NUMBERS,
            "Not Available",
            "not available",
        ],
        "address_1": TEXTS,
        "city": TEXTS,
        "district_id": [1, 2, 7],
        "largest_property_use_type": ["Flats", "flats", "Café"],
        "gross_floor_area": [0.0, 100.0, 250.0, 250.0],
        "site_eui": [-1.0, 0.0, 10.0, 20.0, 20.5, 30.0, 40.0, 1e6],
        "latitude": LATITUDES,
        "longitude": LONGITUDES,
        "submitted_at": TIMES,
        "notes": TEXTS,
    },
    "tonnage": {
        "month": [
            *(
                "2016 / 06",
                "2016 / 7",
                "2016 / 07",
                "2017 / 06",
                "2017 / 07",
                "2022 / 12",
            ),
            *(
                "2024 / 6",
                "2024 / 07",
                "2016 / 13",
                "2016 / 00",
                "2016/07",
                "2016 / 07\n",
                "",
            ),
        ],
        "borough": ["North", "north", ""],
        "district_id": [1, 2, 3, 4, 5, 6],
        "refusetonscollected": [0.0, 0.0, 8.0, 8.0, -8.0, 80.0],
        "papertonscollected": [0.0, 2.0, None],
        "xmastreetons": [0.5, None, None],
        "reported_at": TIMES,
    },
    "agency_indicators": {
        "id": [2851, 12319, 12393, 10956, 5],
        "indicator": [
            "Bicycle lane miles installed",
            "Bicycle lane miles installed — Protected",
            "Bicycle lane miles installed - Protected",
        ],
        "district_id": [1, 2],
        "fiscalyear": [2018, 2019, 2020, 2023, 2024, 2025],
        "valuedate": [date(2019, 7, 1), date(2019, 8, 1), date(2020, 6, 1)],
        "acceptedvalue": [0.0, 5.0, 7.0, 12.0, -1.0],
        "acceptedvalueytd": [*NUMBERS, *INVALID_NUMBERS, "100000"],
    },
    "ghg_inventory": {
        "sectors_sector": [
            "Stationary Energy",
            "Stationary Energy",
            "Transportation",
            "Total",
        ],
        "inventory_type": ["GPC", "GPC", "Municipal"],
        "category_label": ["Homes", "Shops", "Fugitive"],
        "source_label": ["#2 fuel oil", "#6 fuel oil", "Fuel oil", "Biofuel", "Steam"],
        "district_id": list(range(30)),
        "cy_2005_tco2e_100_yr_gwp": [0.0, 0.0, 4e6, None],
        "cy_2012_tco2e": [1.0, 3e6, None],
        "cy_2025_tco2e_100_yr_gwp": [0.0, 2e4, -1.0, None],
        "cy_2025_tco2e": [7.0],
        "cy_2026_tco2e_20_yr_gwp": [9.0],
    },
    "solar_projects": {
        "project_id": [1, 2, 3],
        "interconnection_date": [
            *TIMES,
            *(datetime(2013, 12, 31, 23), datetime(2014, 1, 1)),
            *(datetime(2024, 12, 31), datetime(2025, 1, 1)),
        ],
        "county": COUNTIES,
        "zip": ["00001", "3"],
        "estimated_pv_system_size": [0.0, -2.0, 4.0, 8000.0],
    },
    "chargers": {
        "agency": TEXTS,
        "station_name": TEXTS,
        "borough": ["North", "South"],
        "community_district": ["1", "01", " 1", "2", "7", "x"],
        "type_of_charger": ["Fast", "Slow"],
        "no_of_plugs": [0, 1, 2, -1],
        "latitude": [degrees + 0.00011 * bool(degrees) for degrees in LATITUDES],
        "longitude": LONGITUDES,
    },
    "air_values": {
        "geo_type": ["CD", "CD", "CD", "cd", "Zone"],
        "geo_id": [1, 2, 3],
        "time_period_id": [1, 2, 3, 4, 5, 6, 99],
        "value": [*map(float, range(0, 101, 5)), -999.0, 100.5],
    },
    "organics": {
        "fiscal_year": [2020, 2021],
        "number_of_1_9_unit_buildings": [0, 5],
        "number_of_10_unit_buildings": [-1, 5],
        "number_of_schools": [7],
    },
}

FIELD_VALUES = {
    "project_id": [
        "1",
        "2",
        "2.0",
        "3e0",
        " 4 ",
        "2.5",
        "9007199254740993",
        "1e30",
        "x",
        5,
        "0",
    ],
    "interconnection_date": ISO_TEXTS,
    "updated_at": ISO_TEXTS,
    "county": [*COUNTIES, '},{"'],
    "estimated_pv_system_size": ["4", "4.0", "5", *INVALID_NUMBERS, 2.5, True],
    "station_name": TEXTS,
    "is_public": [True, False],
    "location": [
        {"type": "Point", "coordinates": [-73.5, 40]},
        [],
        {"b": "1 2", "a": None},
    ],
}
FIELD_HEADERS = [
    json.dumps(list(FIELD_VALUES)),
    '["county", "zip", "county"]',
    "[]",
    "",
    "{}",
    "[",
]
TYPE_HEADERS = [
    '["number", "floating_timestamp", "fixed_timestamp", "text", "number", "text", "checkbox"]',
    *('["text", "number"]', '["text", 1, "number"]', "", "x"),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    "[",
    '[{"a": "1"}',
    "[1]",
    "[null]",
    '[{}, "x"]',
    "[[]]",
]
MALFORMED_BODIES += [
    '{"error": true}',
    "{}",
    "[] x",
    "[{}][{}]",
    "[{'a': 1}]",
    '{"GeoID": null}',
]
AIR_CELLS = [1, -7, 2**63, 1.0, 2.5, "1", "CD", None, True, [1], {"a": 1}]


def write_edge_case_tables(
    folder: DataFolder, seed: int, n_rows: int = 400, n_files: int = 2
) -> None:
    """Write edge-case data for every raw table to `folder`."""
    rng = random.Random(seed)
    for table_name, columns in COLUMN_VALUES.items():
        rows = [
            {
                column: rng.choice([*values, *values, None])
                for column, values in columns.items()
            }
            for _ in range(n_rows)
        ]
        if table_name == "air_values":
            for row in rows:
                row["indicator_id"], row["measure_id"] = rng.choice(AIR_SERIES)
        rows += rng.choices(rows, k=n_rows // 4)
        for file_index in range(n_files):
            folder.append(table_name, rows[file_index::n_files])
    responses = [
        _make_response(rng, response_id)
        for response_id in rng.sample(range(n_rows), n_rows)
    ]
    for file_index in range(n_files):
        folder.append("portal_pages", responses[file_index::n_files])
    folder.write("air_periods", _make_periods())
    folder.write("dataset_metadata", _make_metadata())


def _make_response(rng: random.Random, response_id: int) -> dict:
    dataset = rng.choice(
        ["solar_projects", "solar_projects", "chargers", "airfields", "air_1"]
    )
    if rng.random() < 0.25:
        body = rng.choice(MALFORMED_BODIES)
    else:
        document = _make_air_document(rng) if dataset == "air_1" else _make_records(rng)
        body = json.dumps(document, indent=rng.choice([None, 1]))
    return {
        "response_id": response_id,
        "extract_id": rng.randrange(25),
        "dataset": dataset,
        "page_no": rng.randrange(-1, 4),
        "page_count": rng.randrange(-1, 5),
        "fetched_at": rng.choice(TIMES),
        "status": rng.choice([200, 200, 200, 200, 503]),
        "fields_header": rng.choice([FIELD_HEADERS[0]] * 5 + [*FIELD_HEADERS, None]),
        "types_header": rng.choice([TYPE_HEADERS[0]] * 5 + [*TYPE_HEADERS, None]),
        "body": body,
    }


def _make_records(rng: random.Random) -> list[dict]:
    return [
        {
            field: rng.choice([*FIELD_VALUES[field], None])
            for field in rng.sample(list(FIELD_VALUES), rng.choice([0, 5, 8, 8]))
        }
        for _ in range(rng.randrange(4))
    ]


def _make_air_document(rng: random.Random) -> list | dict:
    keys = rng.sample(
        ["MeasureID", "GeoType", "GeoID", "TimePeriodID", "Value", "Note"], 5
    )
    if rng.random() < 0.5:
        return [
            {key: rng.choice(AIR_CELLS) for key in keys}
            for _ in range(rng.randrange(4))
        ]
    return {key: rng.choices(AIR_CELLS, k=rng.randrange(4)) for key in keys}


def _make_periods() -> list[dict]:
    periods = [("year", "2023"), ("year", "2023"), ("year", "2022"), ("year", None)]
    periods += [("season", "Winter 2024"), (None, "2025")]
    return [
        {"time_period_id": period_id, "time_type": time_type, "time_period": label}
        for period_id, (time_type, label) in enumerate(periods, start=1)
    ]


def _make_metadata() -> list[dict]:
    update_times = {
        "tonnage": "2025-07-01T03:00:00Z",
        "agency_indicators": "2024-07-01T03:00:00",
        "solar_projects": "2025-01-01",
        "vehicles": "2025-01-01T04:59:59+0000",
    } | {f"other_{i}": text for i, text in enumerate(ISO_TEXTS)}
    measures = [
        {"measure_id": measure_id, "measure_name": name, "display_type": unit}
        for measure_id, name, unit in [
            *((1425, "Dust", "µg"), (1425, "Dust, again", None), (1428, None, "")),
            *((7, "Haze", "ppb"), (6, "Unused", "ppb"), (None, "Nameless", "ppb")),
        ]
    ]
    return [
        *(
            {"dataset": dataset, "collection": "city", "data_updated_at": ts}
            for dataset, ts in update_times.items()
        ),
        {"dataset": "air_1", "collection": "air", "measures": [*measures, None]},
    ]
