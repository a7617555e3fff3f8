"""Tests for running portal-style (SoQL) queries on stored tables."""

import pytest

from greentally.plans.portal.query import query_table, run_query
from tests.comparing import assert_matches_sql, get_physical_plan

CASES = {
    "functions": (
        "solar_projects",
        """SELECT date_extract_y(`interconnection_date`) AS `y`, count(*) AS n
        WHERE NOT caseless_one_of(county, "kings", 'Queens')
            AND interconnection_date > '2014-01-01T00:00:00' :: floating_timestamp
        GROUP BY date_extract_y(`interconnection_date`)""",
        """SELECT year(interconnection_date)::INT AS y, count(*) AS n FROM solar_projects
        WHERE lower(county) NOT IN ('kings', 'queens') AND interconnection_date > '2014-01-01'
        GROUP BY y""",
    ),
    "grouping by an alias": (
        "vehicles",
        """SELECT CASE WHEN zip::number > 1 THEN '{x}::number' ELSE zip END AS area,
            count(DISTINCT vin) AS n
        WHERE record_type == 'BOAT' GROUP BY area""",
        """SELECT if(zip::DOUBLE > 1, '{x}::number', zip) AS area, count(DISTINCT vin) AS n
        FROM vehicles WHERE record_type = 'BOAT' GROUP BY area""",
    ),
    "order and limit": (
        "air_periods",
        "SELECT * ORDER BY time_period_id DESC LIMIT 2",
        "FROM air_periods WHERE time_period_id > 4",
    ),
}


@pytest.mark.parametrize(("table", "query", "sql"), CASES.values(), ids=CASES)
def test_query_matches_reference_sql(spark, odd_dir, table, query, sql):
    assert_matches_sql(
        query_table(spark, odd_dir, table=table, query=query), sql, odd_dir
    )


def test_predicates_are_pushed_down(spark, odd_dir):
    result_df = query_table(
        spark, odd_dir, table="vehicles", query="SELECT vin WHERE zip = '1'"
    )
    assert "EqualTo(zip,1)" in get_physical_plan(result_df)


def test_within_box_takes_northwest_corner_first(spark):
    points = [
        (1, '{"coordinates": [-74, 40.7]}'),
        (2, '{"coordinates": [40.7, -74]}'),
        (3, None),
    ]
    df = spark.createDataFrame(points, ["id", "location"])
    result_df = run_query(df, "SELECT id WHERE within_box(location, 41, -75, 40, -73)")
    assert result_df.collect() == [(1,)]


def test_queries_table_without_declared_schema(spark, data):
    spark.range(3).write.parquet(f"{data.path}/trees.parquet")
    result_df = query_table(
        spark, data.path, table="trees", query="SELECT max(id), count(*)"
    )
    assert result_df.first().asDict() == {"max_id": 2, "count": 3}


def test_handles_long_value_lists_and_invalid_casts(spark):
    df = spark.createDataFrame(
        [("Z99", "90"), ("Z99", "Not Available"), ("y", "90")], ["a", "b"]
    )
    value_list = ", ".join(f"'z{i}'" for i in range(100))
    query = f"SELECT * WHERE caseless_one_of(a, {value_list}) AND `b`::number >= (85)::number"
    assert run_query(df, query).collect() == [("Z99", "90")]
