"""Landed lines and JSON Lines landing against plain-Python parsing."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from shoplake.contracts import CONTRACTS, EVENTS
from shoplake.jobs import landing as landing_jobs
from shoplake.operators import landing
from shoplake.operators.cleaning import clean
from shoplake.session import new_workspace
from shoplake.sources.tables import read_bronze, read_table

ID_FIELD = {"events": "event_id", "reviews": "review_id", "products": "product_id"}


def _object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def test_object_check_rejects_trailing_text(spark):
    # Made-up lines: a cut-off object, trailing text, two objects on one line, an array.
    lines = ['{"a": 1}', '  {"a": 1}  ', '{"a": 1} x', '{"a":1}{"b":2}', "[1]", '"s"', "", "{", '{"a": NaN}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(landing.is_json_object("value")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_parse_landing_lines_matches_python(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines").toPandas()
    expected = {}
    for r in lines.itertuples():
        obj = _object(r.value)
        if obj is None:
            expected[(r.file_name, r.line_no)] = (False, None, None, None, r.value)
        else:
            expected[(r.file_name, r.line_no)] = (
                True, _text(obj.get(ID_FIELD[r.source])), _text(obj.get("product_id")), len(obj), None
            )
    got = {
        (r.file_name, r.line_no): (r.parsed, r.record_id, r.product_id, r.field_count, r.corrupt)
        for r in landing_jobs.parse_landing_lines(spark, sf001).collect()
    }
    assert got == expected


def test_raw_line_stats_match_python(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines").toPandas()
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for r in lines.itertuples():
        s = stats[(r.source, r.ingest_date, r.file_name)]
        s[0] += 1
        blank = r.value.strip() == ""
        s[1] += blank
        s[2] += (not blank) and _object(r.value) is None
        s[3] = max(s[3], r.line_no)
    got = {(r.source, r.ingest_date, r.file_name): [r.line_count, r.blank_count, r.bad_count, r.max_line_no]
           for r in landing_jobs.raw_line_stats(spark, sf001).collect()}
    assert got == {k: v for k, v in stats.items()}


def _json_type(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def test_discover_schema_matches_python(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines").toPandas()
    seen = defaultdict(lambda: [0, set(), None])

    def walk(source, day, obj, prefix):
        for key, value in obj.items():
            path = f"{prefix}{key}"
            entry = seen[(source, path)]
            entry[0] += 1
            entry[1].add(_json_type(value))
            entry[2] = day if entry[2] is None else min(entry[2], day)
            if isinstance(value, dict):
                walk(source, day, value, f"{path}.")

    for r in lines.itertuples():
        obj = _object(r.value)
        if obj is not None:
            walk(r.source, r.ingest_date, obj, "")
    expected = {k: (v[0], sorted(v[1]), v[2]) for k, v in seen.items()}
    got = {(r.source, r.field_path): (r.lines_with_field, list(r.json_types), r.first_seen)
           for r in landing_jobs.discover_schema(spark, sf001).collect()}
    assert got == expected


def test_silver_events_from_lines_match_python_parsing(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines").toPandas()
    rows = []
    for r in lines.itertuples():
        obj = _object(r.value) if r.source == "events" else None
        if obj is None:
            continue
        meta = obj.get("metadata") if isinstance(obj.get("metadata"), dict) else None
        fields = ["device", "browser", "referrer", "campaign", "experiment_variant", "order_id", "order_value_usd", "coupon"]
        rows.append((
            _text(obj.get("event_id")), _text(obj.get("user_id")), _text(obj.get("event_type")),
            _text(obj.get("product_id")), _text(obj.get("event_ts_utc")), _text(obj.get("ingest_ts_utc")),
            None if meta is None else tuple(_text(meta.get(f)) for f in fields), r.ingest_date,
        ))
    expected = clean(spark.createDataFrame(rows, CONTRACTS["events"].bronze_schema), EVENTS)
    got = landing_jobs.silver_events_from_lines(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_land_bronze_round_trip_and_refusal(spark, sf0001):
    target = f"{new_workspace(spark, 'landing-test')}/bronze"
    frames = {s: read_bronze(spark, sf0001, s) for s in CONTRACTS}
    landing.land_jsonl(spark, frames, target)
    for source, frame in frames.items():
        back = landing_jobs.read_landed(spark, target, source).select(*frame.columns)
        assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0
    counts = {(r.source, r.ingest_date): r.line_count for r in landing_jobs.landed_line_counts(spark, target).collect()}
    expected = Counter()
    for source, frame in frames.items():
        for r in frame.groupBy("ingest_date").count().collect():
            expected[(source, r.ingest_date)] = r["count"]
    assert counts == dict(expected)
    with pytest.raises(FileExistsError):
        landing.land_jsonl(spark, {"events": frames["events"]}, target)
    landing.land_jsonl(spark, {"events": frames["events"]}, target, overwrite=True)
    again = landing_jobs.read_landed(spark, target, "events")
    assert again.count() == frames["events"].count()


def test_discover_schema_survives_odd_objects(spark):
    # Made-up lines: a repeated key, deep nesting, an array of objects, a broken line.
    lines = ['{"a":1,"a":2}', '{"b":{"c":{"d":null}}}', '{"e":[{"f":1}]}', '{"g":']
    df = spark.createDataFrame(
        [("events", i, v) for i, v in enumerate(lines)], "source string, line_no int, value string"
    ).selectExpr("source", "DATE'2026-03-11' AS ingest_date", "value")
    got = {r.field_path: list(r.json_types) for r in landing.discover_schema(df).collect()}
    assert got["b"] == ["object"] and got["b.c"] == ["object"] and got["b.c.d"] == ["null"]
    assert got["e"] == ["array"] and "e.f" not in got
