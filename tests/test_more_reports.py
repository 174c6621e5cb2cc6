"""Device, baseline and naming reports against plain Python over the stored flows."""

import ipaddress
import re
import statistics
from collections import defaultdict

import pytest

from flowtide.plans import dns_tls_jobs, flow_jobs, inspect_jobs

PRIVATE = re.compile(r"10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.")


@pytest.fixture(scope="module")
def flows(spark, sf01):
    return flow_jobs.flow_rows(spark, sf01, geo_columns=False).collect()


def test_device_inventory(spark, sf01, flows):
    seen = defaultdict(list)
    for r in flows:
        for device in {r.saddr, r.daddr}:
            if PRIVATE.match(device):
                seen[r.sid, device].append(r)
    found = {(r.sid, r.device): r for r in flow_jobs.device_inventory(spark, sf01).collect()}
    assert set(found) == set(seen)
    for (sid, device), rows in seen.items():
        out, back = [r for r in rows if r.saddr == device], [r for r in rows if r.daddr == device]
        got = found[sid, device]
        assert got.flows == len(rows)
        assert (got.first_seen, got.last_seen) == (min(r.stime for r in rows), max(r.ltime for r in rows))
        assert got.bytes_out == sum(r.sbytes for r in out) + sum(r.dbytes for r in back)
        assert got.bytes_in == sum(r.dbytes for r in out) + sum(r.sbytes for r in back)
        assert got.peers == len({r.daddr for r in out} | {r.saddr for r in back})
        assert got.services == sorted({f"{r.proto}/{r.dport}" for r in back if r.dpkts > 0})
        assert got.apps == sorted({r.applabel for r in out if r.applabel})


def test_sensor_traffic_vs_baseline(spark, sf01, flows):
    hours = defaultdict(lambda: defaultdict(list))
    for r in flows:
        hours[r.sid][int(r.stime.timestamp()) // 3600].append(r.sbytes + r.dbytes)
    expected = {}
    for sid, by in hours.items():
        for hour, sizes in by.items():
            if hour - min(by) >= 24:
                usual = statistics.median(sum(by.get(h, [])) for h in range(hour - 24, hour))
                expected[sid, hour] = (len(sizes), sum(sizes), usual, sum(sizes) / usual if usual else None)
    rows = flow_jobs.sensor_traffic_vs_baseline(spark, sf01).collect()
    assert {(r.sid, int(r.hour.timestamp()) // 3600): (r.flows, r.bytes, r.usual_bytes, r.ratio) for r in rows} == expected


def test_name_flows_by_dns(spark, sf01):
    def value(text):
        try:
            return ipaddress.ip_address(text or "")
        except ValueError:
            return None

    answers = defaultdict(list)
    for r in dns_tls_jobs.flatten_dns_records(spark, sf01).where("type_name in ('A', 'AAAA')").collect():
        answers[r.sid, value(r.data)].append((r.ts, r.flow_id, r.idx, re.sub(r"\.\Z", "", r.name.lower())))
    named = flow_jobs.name_flows_by_dns(spark, sf01).collect()
    assert len(named) == flow_jobs.enrich_flows_asn(spark, sf01).count()
    for r in named:
        fits = [a for a in answers.get((r.sid, value(r.daddr)), []) if a[0] <= r.stime] if value(r.daddr) else []
        assert (r.answered_at, r.dns_name) == ((max(fits)[0], max(fits)[3]) if fits else (None, None))


def test_mail_and_news_responses(spark, sf01):
    classified, _ = inspect_jobs.classified_flows(spark, sf01)
    expected = set()
    for r in classified.where("label in (25, 110, 119)").select("flow_id", "label", "reverse_payload").collect():
        for n, line in enumerate(bytes(r.reverse_payload or b"").decode("latin-1").split("\r\n")[:-1], 1):
            pattern = {25: r"220|[45][0-5]\d(?=[ -])", 110: r"\+OK|-ERR", 119: r"[1-5][0-489]\d(?= )"}[r.label]
            if m := re.match(pattern, line):
                text = line[m.end() :]
                expected.add((r.flow_id, n, r.label, m[0], text[1:] if text[:1] in (" ", "-") else text, m[0][0] in "-45"))
    rows = inspect_jobs.mail_news_responses(spark, sf01).collect()
    assert expected and {tuple(r) for r in rows} == expected and len(rows) == len(expected)
