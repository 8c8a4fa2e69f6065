"""Static-file catalog checks and request answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fathom.operators import files

FILES = "path string, content string"
REQUESTS = "request_id long, line string"


def test_request_paths_match_exactly(spark):
    cat = files.catalog(files.check_paths(spark.createDataFrame([("/static/a", "A"), ("/static/e", "")], FILES)))
    lines = [
        (1, "GET /static/a/ HTTP/1.1"),
        (2, "GET /static//a HTTP/1.1"),
        (3, "GET /static HTTP/1.1"),
        (4, "GET /static/a?x=1 HTTP/1.1"),
        (5, "GET static/a HTTP/1.1"),
        (6, "get /static/a HTTP/1.1"),
        (7, "GET  /static/a HTTP/1.1"),
        (8, None),
        (9, "GET"),
        (10, "GET /static/e"),
        (11, "GET /static/a///"),
    ]
    parsed = files.parse_requests(spark.createDataFrame(lines, REQUESTS))
    got = {r["request_id"]: (r["status"], r["body"]) for r in files.resolve(parsed, cat).collect()}
    assert got == {
        1: (200, "A"), 2: (404, None), 3: (404, None), 4: (404, None), 5: (400, None), 6: (400, None),
        7: (400, None), 8: (400, None), 9: (400, None), 10: (200, ""), 11: (200, "A"),
    }


def test_catalog_reasons_in_order(spark):
    rows = [
        ("/other/a", "1"), ("static/b", "1"), ("/static/c/", "1"), ("/static/d//e", "1"),
        ("/static/f", "1"), ("/static/f", "2"), ("/static/g", "1"), ("/static/g/h", "1"),
        ("/static/x/y/z", "1"), ("/static/x", "9"), ("/static/ok", "12"), ("/staticky/q", "1"),
    ]
    checked = files.check_paths(spark.createDataFrame(rows, FILES))
    got = {r["path"]: r["reason"] for r in checked.collect()}
    assert got == {
        "/other/a": "wrong_root", "static/b": "wrong_root", "/static/c/": "malformed",
        "/static/d//e": "malformed", "/static/f": "duplicate", "/static/g": "file_folder_clash",
        "/static/g/h": None, "/static/x/y/z": None, "/static/x": "file_folder_clash",
        "/static/ok": None, "/staticky/q": "wrong_root",
    }
    cat = {r["path"]: (r["parts"], r["depth"], r["size"]) for r in files.catalog(checked).collect()}
    assert cat["/static/x/y/z"] == (["x", "y", "z"], 3, 1)
    assert cat["/static/ok"] == (["ok"], 1, 2)


def test_requests_for_a_hot_file_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(files, "BROADCAST_ROWS_MAX", 0)
    rows = [("/static/hot", "H"), ("/static/cold", "C")]
    cat = files.catalog(files.check_paths(spark.createDataFrame(rows, FILES)))
    lines = [(i, f"GET /static/{'hot' if i % 10 else 'cold'}") for i in range(4000)]
    lines += [(i, None) for i in range(4000, 5000)] + [(i, "GET /static/gone") for i in range(5000, 6000)]
    parsed = files.parse_requests(spark.createDataFrame(lines, REQUESTS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        answers = files.resolve(parsed, cat, share=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = {i: "H" if i % 10 else "C" for i in range(4000)}
    assert {r.request_id: r.body for r in answers} == expected | dict.fromkeys(range(4000, 6000))
    assert len(answers) == 6000
    for body, status in (("H", 200), (None, 400), (None, 404)):
        tasks = Counter(r.task for r in answers if (r.body, r.status) == (body, status))
        assert max(tasks.values()) < 0.5 * tasks.total()


def test_long_answers_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(files, "BROADCAST_ROWS_MAX", 0)
    rows = [("/static/long", "L" * 10_000), ("/static/short", "S")]
    cat = files.catalog(files.check_paths(spark.createDataFrame(rows, FILES)))
    lines = [(i, f"GET /static/{'short' if i % 4 else 'long'}") for i in range(1600)]
    parsed = files.parse_requests(spark.createDataFrame(lines, REQUESTS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        answers = files.resolve(parsed, cat, share_bytes=200_000).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted((r.request_id, r.body) for r in answers) == [(i, "S" if i % 4 else "L" * 10_000) for i in range(1600)]
    tasks = Counter(r.task for r in answers if len(r.body) > 1)
    assert max(tasks.values()) < 0.5 * tasks.total()
