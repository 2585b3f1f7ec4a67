"""Line-feed jobs against their reference SQL, plus the JSON people rules on
lines written here."""

from __future__ import annotations

import pytest

from brook.plans import lines as ln
from tests.oracle import assert_same

CASES = [
    (ln.map_columns, ln.MAP_COLUMNS_SQL),
    (ln.even_number_filter, ln.EVEN_NUMBER_FILTER_SQL),
    (ln.number_side_output_routing, ln.NUMBER_SIDE_OUTPUT_ROUTING_SQL),
    (ln.subtract_until_nonpositive, ln.SUBTRACT_UNTIL_NONPOSITIVE_SQL),
    (ln.geo_log_enrichment, ln.GEO_LOG_ENRICHMENT_SQL),
    (ln.geo_city_daily_money, ln.GEO_CITY_DAILY_MONEY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


PEOPLE = [
    ('{"name": "mira", "age": 41, "fv": 12.5}', ("mira", 41, 12.5)),
    ('{"name": "otto", "age": 7, "fv": 3.25', None),
    ('{"name": "ines" "age": 63, "fv": 80.0}', None),
    ('{"age": 1} xyz', None),
    ('{"age": 1}{"age": 2}', None),
    ('{"age": 1}, {"age": 2}', None),
    ('{"age": 1}, "end"] xyz', None),
    ('  {"name": " padded ", "age": null}  ', (" padded ", None, None)),
    ('{"age": "30"}', None),
    ('{"age": 30.5}', None),
    ('{"age": 3000000000}', None),
    ('{"name": 12}', None),
    ('{"fv": 5, "extra": [1, 2]}', (None, None, 5.0)),
    ("plain text", None),
    ("", None),
    ("[1, 2]", None),
]


def test_json_people_rules(spark, tmp_path):
    rows = [("people", i, None, line) for i, (line, _) in enumerate(PEOPLE)]
    df = spark.createDataFrame(rows, "feed string, line_no bigint, arrival_ts timestamp, line string")
    folder = tmp_path / "feed"
    df.write.parquet(str(folder / "feed_lines.parquet"))
    got = {r.line_no: (r.name, r.age, r.fv) for r in ln.json_people_cleaning(spark, str(folder)).collect()}
    expected = {i: want for i, (_, want) in enumerate(PEOPLE) if want is not None}
    assert got == expected


def test_json_people_on_feed(spark, sf001):
    import json

    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").where("feed = 'people'").collect()

    def good(line):
        try:
            obj = json.loads(line.strip())
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        name, age, fv = obj.get("name"), obj.get("age"), obj.get("fv")
        if name is not None and not isinstance(name, str):
            return None
        if age is not None and (isinstance(age, bool) or not isinstance(age, int) or not -2**31 <= age < 2**31):
            return None
        if fv is not None and (isinstance(fv, bool) or not isinstance(fv, (int, float))):
            return None
        return (name, age, None if fv is None else float(fv))

    expected = {r.line_no: good(r.line) for r in lines}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r.line_no: (r.name, r.age, r.fv) for r in ln.json_people_cleaning(spark, sf001).collect()}
    assert got == expected
