"""Test column expressions on inputs where the equivalent Spark built-in behaves differently."""

import json
import random
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType

from greentally.functions import geo, json_text, labels, metrics, numbers, periods
from greentally.sources.json_documents import parse_table_document


@pytest.fixture
def apply(spark):
    def run(function, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return run


@pytest.fixture
def assert_maps(apply):
    def run(function, cases, dtype="string"):
        assert dict(zip(cases, apply(function, cases, dtype))) == cases

    return run


def test_to_number_parses_strictly(assert_maps):
    invalid = [
        "NA",
        "",
        "1,234",
        "1d",
        "NaN",
        "12%",
        "Infinity",
        "1e999",
        "5\n",
        "\t5",
        ".",
        None,
    ]
    valid = {"12": 12, "1e3": 1000, " 7 ": 7, "-.5": -0.5, "+3.": 3}
    assert_maps(numbers.to_number, valid | dict.fromkeys(invalid))


def test_to_whole_number_preserves_precision(assert_maps):
    valid = {
        "12.0": 12,
        " 1.2e1 ": 12,
        "-0.0": 0,
        "0e99999": 0,
        "9007199254740993": 2**53 + 1,
    }
    int64_bounds = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid = [
        "12.5",
        "0.5",
        "1e-999999999",
        str(2**63),
        "1e30",
        "x",
        "7\n",
        "1.0000000000000001",
    ]
    assert_maps(numbers.to_whole_number, valid | int64_bounds | dict.fromkeys(invalid))


def test_to_timestamp_converts_to_utc_only_with_explicit_offset(assert_maps):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-01-01T00:30:00+0100": datetime(2023, 12, 31, 23, 30),
        "2024-01-01T22:00:00-05:30": datetime(2024, 1, 2, 3, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "2024",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00",
        "now",
    ]
    invalid += [
        "2024-01-01T10:00:00+9999",
        "2024-01-01T10:00:60",
        "0000-01-01",
        " 2024-01-01",
        None,
    ]
    assert_maps(periods.to_timestamp, valid | dict.fromkeys(invalid))


def test_fiscal_year_ends_at_local_midnight(assert_maps):
    cases = {
        "2025-07-01T03:59:59Z": date(2024, 6, 30),
        "2025-07-01T04:00:00Z": date(2025, 6, 30),
        "2025-07-01T03:00:00": date(2025, 6, 30),
        "unknown": None,
    }
    assert_maps(
        lambda text: periods.previous_period_end(periods.to_local_date(text), "YE-JUN"),
        cases,
    )


@pytest.mark.parametrize(
    "frequency", ["YE", "YE-JUN", "YE-FEB", "YE-DEC", "QE", "ME", "W", "D"]
)
def test_period_ends_match_pandas_offsets(apply, frequency):
    days = pd.date_range("2023-01-01", "2025-03-31")
    expected = [
        (day - pd.tseries.frequencies.to_offset(frequency)).date() for day in days
    ]
    assert (
        apply(
            lambda day: periods.previous_period_end(day, frequency), days.date, "date"
        )
        == expected
    )


def test_unsupported_frequency_raises(spark):
    with pytest.raises(ValueError, match="2W"):
        periods.previous_period_end(F.current_date(), "2W")


def test_months_map_to_fiscal_year_ending_in_june(assert_maps):
    cases = {"2016 / 06": 2016, "2016 / 07": 2017, "2016 / 7": 2017, "2016 / 12": 2017}
    cases |= dict.fromkeys(
        ["2016 / 13", "2016 / 0", "2016/07", "16 / 07", "2016 / 07 ", "", None]
    )
    assert_maps(lambda text: periods.fiscal_year(periods.to_month(text)), cases)


def test_bucket_lower_bounds_are_inclusive(assert_maps):
    lower_bounds = {"low": 0, "high": 85, "middle": 55}
    cases = {
        85.0: "high",
        84.9: "middle",
        55.0: "middle",
        0.0: "low",
        -1.0: "none",
        None: "none",
    }
    assert_maps(
        lambda value: labels.bucketize(value, lower_bounds, "none"), cases, "double"
    )


def test_labels(assert_maps):
    assert_maps(
        lambda t: labels.recode(t, {"x": ["a", "b"]}), {"a": "x", "A": "A", None: None}
    )
    assert_maps(
        lambda t: labels.is_in_ignore_case(t, ["Ab"]),
        {"aB": True, "ab ": False, None: None},
    )
    assert_maps(labels.year_in, {"cy_2019_tco2e_100": 2019, "total": None})


def test_run_rate_is_null_when_no_years_remain(assert_maps):
    cases = {6: pytest.approx(71.291231666), 0: None, -1: None}
    assert_maps(
        lambda years: metrics.required_run_rate(F.lit(427.74739), years), cases, "int"
    )


def test_relative_change_from_zero_is_null(assert_maps):
    cases = {4.0: 0.5, 0.0: None, None: None}
    assert_maps(lambda base: metrics.relative_change(F.lit(6.0), base), cases, "double")


def test_bounding_box_can_cross_antimeridian(assert_maps):
    box = geo.BoundingBox(south=-1, west=170, north=1, east=-170)
    cases = {(0, 170): True, (1, -170): True, (0, 0): False, (2, 175): False}
    assert_maps(
        lambda point: geo.within_box(point.y, point.x, box),
        cases,
        "struct<y: int, x: int>",
    )


def test_record_parsers_accept_only_valid_arrays_of_objects(assert_maps):
    # Synthetic response bodies, deliberately malformed.
    malformed = [
        '[{"a": 1}',
        "[{}] x",
        "[{}][{}]",
        "[{},]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[{1: 2}]",
    ]
    malformed += [
        "[null]",
        "[{}, 2]",
        '["{}"]',
        "[[]]",
        "{}",
        "null",
        "",
        '[{"a": 01}]',
        None,
    ]
    malformed += [
        '[1, {"value": [{}], "end": 1}]',
        '{"value": [{}], "end": 1}',
        "[{}]}",
    ]
    cases = {"[]": 0, ' [ {}, {"a": "},{"} ]\n': 2} | dict.fromkeys(malformed)
    assert_maps(
        lambda body: F.array_size(json_text.parse_verbatim_records(body)), cases
    )
    assert_maps(
        lambda body: F.array_size(json_text.parse_records(body, "struct<>")), cases
    )


def make_corrupted_copies(text: str, n_edits: int) -> list[str]:
    """Return fuzzed copies of `text`: all prefixes, single-character edits and added suffixes."""
    rng = random.Random(len(text))
    edits = [
        text[:pos]
        + rng.choice(["", *'{}[]",:\\ 0.e-n'])
        + text[pos + rng.randrange(2) :]
        for pos in rng.choices(range(len(text) + 1), k=n_edits)
    ]
    suffixes = [
        ',"error":"timeout"',
        ',"end":1} garbage',
        ',"value":[]',
        '},"x":{"y":1',
        "}}",
        ",[]",
    ]
    return (
        [text[:end] for end in range(len(text) + 1)]
        + edits
        + [text + suffix for suffix in suffixes]
    )


def parse_json_or_none(text: str):
    try:
        return json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "document",
    [
        '[{"a": "1.0", "b": -2.50e1}, {"b": "x\\"},{", "c": null}, {}]',
        '{"a": [1, 20], "b": ["x"]}',
    ],
)
def test_corrupted_json_parsing_matches_python(apply, document):
    def run_parsers(text):
        records = json_text.parse_verbatim_records(text)
        table = parse_table_document(text, {"a": ("a", json_text.json_integer)})
        return F.struct(
            json_text.is_json_document(text),
            F.transform(
                records, lambda record: json_text.restore_number_literals(record["b"])
            ),
            F.array_size(json_text.parse_records(text, "struct<>")),
            F.array_size(table),
        )

    texts = make_corrupted_copies(document, n_edits=3000)
    for text, actual in zip(texts, apply(run_parsers, texts)):
        value = parse_json_or_none(text)
        if isinstance(value, list) and all(isinstance(item, dict) for item in value):
            expected = (
                True,
                [record.get("b") for record in value],
                len(value),
                len(value),
            )
        elif isinstance(value, dict) and all(
            isinstance(item, list) for item in value.values()
        ):
            expected = (True, None, None, max(map(len, value.values()), default=0))
        else:
            expected = (isinstance(value, list | dict), None, None, None)
        assert tuple(actual) == expected, text


def test_verbatim_parsing_preserves_source_values(assert_maps):
    def round_trip(value):
        body = F.concat(F.lit('[{"b": "\\"9", "a": '), value, F.lit("}]"))
        return json_text.restore_number_literals(
            json_text.parse_verbatim_records(body)[0]["a"]
        )

    cases = {
        "1.50": "1.50",
        "-1E-7": "-1E-7",
        "-0": "-0",
        "true": "true",
        "null": None,
        '" 1.50 \\u00e9"': " 1.50 é",
        '{"z": [1.10, "2.0 x"], "y": {}}': '{"z":[1.10,"2.0 x"],"y":{}}',
        '"first", "a": "last"': "last",
    }
    assert_maps(round_trip, cases)


def test_parse_table_document_ignores_unused_columns(assert_maps):
    fields = {"a": ("a", json_text.json_integer)}
    duplicate_keys = '{"x": 1, "x": 2}'
    cases = {
        f'{{"a": [7], "b": [{duplicate_keys}]}}': [7],
        f'[{{"a": 7, "b": {duplicate_keys}}}]': [7],
    }
    assert_maps(lambda text: parse_table_document(text, fields)["a"], cases)


def test_format_plain_decimal_is_lossless_without_exponent(apply):
    texts = "45649110.88 1e7 -1.25e7 1.05e-5 -1e-4 0.5 1.7e308 5e-324 1e10".split()
    formatted = apply(
        lambda text: numbers.format_plain_decimal(text.cast("double")), texts
    )
    assert formatted[:5] == [
        "45649110.88",
        "10000000.0",
        "-12500000.0",
        "0.0000105",
        "-0.0001",
    ]
    assert list(map(float, formatted)) == list(
        map(float, texts)
    ) and "E" not in "".join(formatted)


def test_large_bodies_are_parsed_without_truncation(apply):
    body = json.dumps(
        [{"note": 'x\\"' * 100_000}, *({"n": n / 8} for n in range(50_000))]
    )
    assert apply(
        lambda text: F.size(json_text.parse_verbatim_records(text)), [body]
    ) == [50_001]


def test_zip_to_map_keeps_last_value_for_duplicate_key(apply):
    keys = [["a", "b", "a"], ["a"], ["a", None, "b", "c"], None]
    expected = [{"a": 3, "b": 2}, {"a": 1}, {"a": 1, "b": 3, "c": None}, None]
    maps = apply(
        lambda names: json_text.zip_to_map(names, F.lit([1, 2, 3])),
        keys,
        "array<string>",
    )
    assert maps == expected


def test_text_is_cast_to_declared_types(assert_maps):
    assert_maps(
        lambda t: json_text.try_cast_text(t, IntegerType()),
        {"2016.0": 2016, "3e9": None},
    )
    date_cases = {"2020-11-01T00:00:00.000": date(2020, 11, 1)}
    assert_maps(lambda t: json_text.try_cast_text(t, DateType()), date_cases)
    with pytest.raises(ValueError, match="binary"):
        json_text.try_cast_text(F.lit(""), BinaryType())
