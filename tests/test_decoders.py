"""Decoding of social messages, trip lines and control messages, including bad input.

All messages and lines below are made up for the tests.
"""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from edgestream.functions.durations import duration_ms
from edgestream.operators import filters
from edgestream.operators.controls import attach_controls
from edgestream.sources import controls, social

AUTHOR_RECORD = json.dumps({
    "id": "edge-1", "label": "Author", "remark": "Weibo",
    "source": {"id": "user-1", "label": "User", "name": "Ann", "city": "Oslo",
               "age": 28, "gender": "f"},
    "target": {"id": "post-1", "label": "Weibo", "name": "post text", "agent": "web"},
    "timestamp": "1700000000123"})


def messages(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "record_id long, value string")


def test_single_record_groups_to_author_user_weibo(spark):
    edges = social.social_edges(messages(spark, [AUTHOR_RECORD]))
    no_controls = spark.createDataFrame(
        [], "seq long, valid_from_ms long, valid_to_ms long, window_ms long, slide_ms long, "
            "vertex_filter string, edge_filter string, with_grouping boolean")
    stamped = attach_controls(edges, no_controls).withColumn("with_grouping", F.lit(True))
    row = filters.controlled_grouping(stamped).first()
    assert f"{row.label}-{row.src_id}-{row.dst_id}-{row.edge_count}" == "Author-User-Weibo-1"
    e = edges.first()
    assert e.ts_ms == 1700000000123 and e.props == {"remark": "Weibo"}
    assert e.src_props == {"name": "Ann", "city": "Oslo", "age": "28", "gender": "f"}
    assert e.dst_props == {"name": "post text", "agent": "web"}


def rec(**kw):
    base = {"id": "x1", "label": "At", "source": {"id": "s", "label": "Comment", "name": "n",
                                                  "agent": "a", "city": "c"},
            "target": {"id": "t", "label": "User", "name": "u", "age": "unknown"},
            "timestamp": 5}
    base.update(kw)
    return json.dumps(base, ensure_ascii=False)


def test_social_validity_and_reasons(spark):
    values = [
        rec(),                                             # valid, remark missing -> Comment
        rec(remark="Weibo", label="Mentioned"),            # valid, Weibo source type
        rec(label="at"),                                   # wrong case
        rec(label=None),
        "{\"id\": \"x\", \"label\": \"At\"",               # cut off
        "",
        "not json",
        rec(source="plain"),
        rec(target={"label": "User"}),
        rec(timestamp="2026-03-02"),
        rec(timestamp=1.5),
        rec(timestamp="123"),                              # quoted integer is fine
        rec(label="Fans", source={"id": "s", "name": "名前 \"q\" {b} \\"}),
    ]
    decoded = {r.record_id: r for r in social.decode_messages(messages(spark, values)).collect()}
    reasons = {k: v.reason for k, v in decoded.items()}
    assert reasons == {1: None, 2: None, 3: "bad_label", 4: "bad_label", 5: "bad_json",
                       6: "bad_json", 7: "bad_json", 8: "bad_endpoint", 9: "bad_endpoint",
                       10: "bad_time", 11: "bad_time", 12: None, 13: None}
    assert decoded[1].src_props == {"name": "n", "agent": "a"}      # Comment keeps name, agent
    assert decoded[1].dst_props == {"name": "u", "age": "unknown"}
    assert decoded[1].props == {}
    assert decoded[2].props == {"remark": "Weibo"}
    assert decoded[13].src_label is None
    assert decoded[13].src_props == {"name": "名前 \"q\" {b} \\"}
    rejects = social.social_rejects(messages(spark, values))
    assert rejects.count() == 9


TRIP = ('600,"2021-01-01 00:00:04.1230","2021-01-01 00:10:04.1230",72,"Pier ""A"", North",'
        '40.76,-73.99,79,"Elm St",40.71,-74.00,72,"Subscriber",1990,2')
HEADER = '"tripduration","starttime","stoptime","start station id"'


def lines(spark, values):
    return spark.createDataFrame([(i + 1, "f.csv", i + 1, v) for i, v in enumerate(values)],
                                 "line_id long, file_name string, line_no long, value string")


@pytest.mark.parametrize("text,ms", [
    ("30.seconds", 30000), ("6.HOURS", 21600000), ("90.Minutes", 5400000),
    ("600000.milliseconds", 600000), ("1.days", 86400000), ("1500000.nanoseconds", 1),
    ("999.microseconds", 0), ("ten.minutes", None), ("5.fortnights", None),
    ("5 minutes", None), ("-5.minutes", -300000), ("", None), ("null", None),
])
def test_durations(spark, text, ms):
    assert spark.range(1).select(duration_ms(F.lit(text)).alias("d")).first().d == ms


def test_control_validity(spark):
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    values = ['{"windowSize": "0.seconds"}', '{"windowSize": "1.hours", "timestamp": 5}',
              '{"slideSize": "x.hours"}', '{"withGrouping": "TRUE", "timestamp": "7"}',
              '{"windowSize": null, "vertexLabel": "null"}', '{"cut": ']
    msgs = spark.createDataFrame([(i + 1, at, v) for i, v in enumerate(values)],
                                 "msg_id long, arrival_ts timestamp, value string")
    decoded = {r.msg_id: r for r in controls.decode_controls(msgs).collect()}
    assert [decoded[i].reason for i in range(1, 7)] == [
        "bad_size", None, "bad_size", None, None, "bad_json"]
    assert decoded[2].window_ms == 3600000 and decoded[2].valid_from_ms == 5
    assert decoded[4].with_grouping is True and decoded[4].valid_from_ms == 7
    assert decoded[5].window_ms == 30000 and decoded[5].vertex_filter == "null"
    assert decoded[5].valid_from_ms == int(at.timestamp() * 1000)
    hist = {r.seq: r for r in controls.control_history(msgs).collect()}
    assert sorted(hist) == [2, 4, 5]
    assert hist[2].valid_to_ms == 7 and hist[4].valid_to_ms == hist[5].valid_from_ms
    assert hist[5].valid_to_ms is None


def test_only_whole_objects_are_messages(spark):
    # made-up messages with deliberate faults
    good = ('{"id": "1", "label": "Fans", "source": {"id": "a", "label": "User"}, '
            '"target": {"id": "b", "label": "User"}, "timestamp": 5}')
    values = [good, f" {good} ", f"{good} x", good + good, f"{good},{good}", good.replace('"', "'"), f"[{good}]", "", None, "null", "7"]
    messages = spark.createDataFrame(list(enumerate(values)), "record_id long, value string")
    decoded = social.decode_messages(messages)
    assert {r.record_id: r.reason for r in decoded.collect()} == {0: None, 1: None, **dict.fromkeys(range(2, 11), "bad_json")}
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows = [(i, at, v) for i, v in enumerate(['{"timestamp": 5}', '{"timestamp": 5} x', "{'timestamp': 5}"])]
    settings = controls.decode_controls(spark.createDataFrame(rows, "msg_id long, arrival_ts timestamp, value string"))
    assert {r.msg_id: r.reason for r in settings.collect()} == {0: None, 1: "bad_json", 2: "bad_json"}


def test_filters_do_not_parse_messages_again(spark):
    messages = spark.createDataFrame([(1, "{}")], "record_id long, value string")
    plan = social.social_edges(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(source,StructType") <= 1
