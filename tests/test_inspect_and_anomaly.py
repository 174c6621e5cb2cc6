import numpy as np
import pytest
from pyspark.sql import functions as F
from flowtide.operators import inspect as I


def _rules():
    # made-up rule list in the shape of the rule table
    return [
        I.Rule(80, 1, "regex", r"^GET \S+ HTTP/1\.[01]", (80, 8080), None, True,
               (I.Extractor("host", r"(?mi)^Host:[ \t]*([^\r\n]+)", True),
                I.Extractor("ua", r"(?mi)^User-Agent:[ \t]*([^\r\n]*)", True),
                I.Extractor("host", r"(?mi)^X-Host:[ \t]*([^\r\n]+)", True),
                I.Extractor("off", r"(.)", False))),
        I.Rule(21, 2, "regex", r"^220[ -]", (21,), 6, True, (I.Extractor("user", r"(?m)^USER ([^\r\n]+)", True),)),
        I.Rule(443, 3, "plugin", None, (443,), 6, True),
        I.Rule(9, 4, "signature", r"MAGIC", (), None, True),
        I.Rule(7, 5, "regex", r"^PING", (), None, False),
    ]


def _flows(spark, rows):
    return spark.createDataFrame(rows, "flow_id long, sid string, ts timestamp, proto long, sport long, dport long, payload binary, reverse_payload binary")


def test_classification_order(spark):
    import datetime as dt

    ts = dt.datetime(2024, 4, 1)
    # made-up payloads for the test
    http = b"GET / HTTP/1.1\r\nHost: a.example\r\nX-Host: b.example\r\nHost: c.example\r\nUser-Agent: \r\n\r\n"
    rows = [
        (1, "s", ts, 6, 5000, 80, http, None),
        (2, "s", ts, 6, 5000, 21, b"USER x\r\n", b"220 ready\r\n"),      # reverse side matches
        (3, "s", ts, 6, 5000, 80, b"xx MAGIC", None),                      # signature first
        (4, "s", ts, 17, 5000, 21, None, b"220 ready\r\n"),                # rule is TCP only
        (5, "s", ts, 47, None, None, http, None),                          # not TCP/UDP
        (6, "s", ts, 6, 5000, 9999, b"PING", None),                        # inactive rule
        (7, "s", ts, 6, 21, 80, http, b"220 ready\r\n"),                    # source-port hint first
    ]
    got = {r.flow_id: (r.label, r.direction) for r in I.classify(_flows(spark, rows), _rules()).collect()}
    assert got == {1: (80, "forward"), 2: (21, "reverse"), 3: (9, "forward"), 4: (0, None), 5: (0, None),
                   6: (0, None), 7: (21, "reverse")}


def test_extraction_order_and_limits(spark):
    import datetime as dt

    # made-up payloads for the test
    http = b"GET / HTTP/1.1\r\nHost: a.example\r\nX-Host: b.example\r\nHost: c.example\r\nUser-Agent: \r\n\r\n"
    df = _flows(spark, [(1, "s", dt.datetime(2024, 4, 1), 6, 5000, 80, http, b"Host: r.example\r\n")])
    rules = _rules()
    items = I.extract(I.classify(df, rules), rules)
    got = [(r.element, r.seq, r.extractor, r.direction, r.value) for r in items.orderBy("element", "seq").collect()]
    assert got == [("host", 0, 0, "forward", "a.example"), ("host", 1, 0, "forward", "c.example"),
                   ("host", 2, 0, "reverse", "r.example"), ("host", 3, 2, "forward", "b.example"),
                   ("ua", 0, 1, "forward", "")]
    kept = I.limit_fields(items, per_field=5, per_record=14)
    assert [(r.element, r.seq, r.value, r.truncated) for r in kept.orderBy("extractor", "seq").collect()] == [
        ("host", 0, "a.exa", True), ("host", 1, "c.exa", True)]
    assert I.limit_fields(items, per_field=70000, per_record=70000).where("truncated").count() == 0
