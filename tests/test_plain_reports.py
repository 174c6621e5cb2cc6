"""Reports on stored flows and spool lines against plain Python."""

import ipaddress
import json
from collections import defaultdict

import pytest
from plain_impl import is_private
from plain_tables import expected, rows, table
from pyspark.sql import functions as F

from flowtide.plans import flow_jobs, inspect_jobs

HOUR = 3600 * 10**6
BASELINE_END = 1712188800 * 10**6


@pytest.fixture(params=["odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def collected(df):
    """Rows with their times in microseconds."""
    return df.withColumns({c: F.unix_micros(c) for c, t in df.dtypes if t == "timestamp"}).collect()


def grouped(items, key):
    out = defaultdict(list)
    for item in items:
        out[key(item)].append(item)
    return out.items()


def test_reports_on_stored_flows(spark, folder):
    flows = collected(flow_jobs.flow_rows(spark, folder))
    size = lambda rs: sum(r.sbytes + r.dbytes for r in rs)
    pairs = [(*k, len(rs), size(rs)) for k, rs in grouped(flows, lambda r: (r.scountry, r.dcountry))]
    assert rows(flow_jobs.bytes_by_country_pair(spark, folder)) == expected(pairs)
    peers = [
        (*k, max(r.dasn for r in rs), min(r.stime for r in rs), max(r.ltime for r in rs), len(rs), size(rs))
        for k, rs in grouped([r for r in flows if not is_private(r.daddr)], lambda r: (r.sid, r.daddr))
    ]
    assert rows(flow_jobs.external_peers_by_sensor(spark, folder)) == expected(peers) and peers
    services = []
    for k, rs in grouped(flows, lambda r: (r.proto, r.daddr, r.dport)):
        first = min((r.stime, r.sid) for r in rs)
        if first[0] >= BASELINE_END:
            services.append((*k, *first, len(rs), len({r.saddr for r in rs})))
    assert rows(flow_jobs.services_first_seen_after_baseline(spark, folder)) == expected(services) and services


def test_reports_on_spool_lines(spark, folder):
    lines = {(r["path"], r["line_no"]): r for r in table(folder, "flow_lines")}
    copies = table(folder, "flow_lines")
    reasons = {(r.path, r.line_no): r.reason for r in flow_jobs.validate_flow_lines(spark, folder).collect()}
    flows = collected(flow_jobs.normalize_flows(spark, folder))
    late = [
        (r.path, r.line_no, r.sid, r.ltime, at, (at - r.ltime) // 10**6)
        for r in flows if (at := lines[r.path, r.line_no]["arrived"]) - r.ltime > HOUR
    ]
    assert rows(flow_jobs.late_arrival_flows(spark, folder)) == expected(late) and late
    sensor = lambda r: r["path"].split("/")[-2]
    valid = [r for r in copies if reasons[r["path"], r["line_no"]] is None]
    repeated = [
        (*k, len(rs), len({r["path"] for r in rs})) for k, rs in grouped(valid, lambda r: (sensor(r), r["line"])) if len(rs) > 1
    ]
    assert rows(flow_jobs.repeated_flow_lines(spark, folder)) == expected(repeated) and repeated
    non_ip = {(r.path, r.line_no) for r in flows if not r.saddr or not r.daddr}
    quality = []
    for sid, rs in grouped(copies, sensor):
        found = [reasons[r["path"], r["line_no"]] for r in rs]
        quality.append((
            sid, len(rs), *[found.count(reason) for reason in (None, "not_json", "no_flows", "bad_time", "bad_address", "bad_integer")],
            sum((r["path"], r["line_no"]) in non_ip for r in rs), len({r["path"] for r in rs}), max(r["arrived"] for r in rs),
        ))
    assert rows(flow_jobs.ingest_quality_by_sensor(spark, folder)) == expected(quality)


def test_block_ranges_and_gaps(spark, folder):
    found = []
    for source, name in (("asn", "asn_blocks"), ("country", "country_blocks")):
        for b in table(folder, name):
            value = b["autonomous_system_organization"] if source == "asn" else b["iso_code"]
            number = (b["autonomous_system_number"] or 0) if source == "asn" else None
            try:
                net = ipaddress.ip_network(b["network"].strip(), strict=False)
                digits = 8 if net.version == 4 else 32
                ends = (net.version, net.prefixlen, *[f"{int(a):0{digits}x}" for a in (net[0], net[-1])])
            except ValueError:
                ends = (None,) * 4
            found.append((source, b["network"], *ends, number, (value or "").lower()))
    assert rows(flow_jobs.geo_block_ranges(spark, folder)) == expected(found)
    lookup = flow_jobs.address_geo_lookup(spark, folder).collect()
    gaps = [(r.addr, r.family, r.flows) for r in lookup if r.family and not r.is_private and not r.asn and not r.country]
    assert rows(flow_jobs.unmatched_public_addresses(spark, folder)) == expected(gaps)


def test_unexpected_ports_and_inspection_lines(spark, folder):
    flows = {f["flow_id"]: f for f in table(folder, "payload_flows")}
    classified, rules = inspect_jobs.classified_flows(spark, folder)
    ports = {rule.position: {rule.label, *rule.ports} for rule in rules}
    odd_ports = []
    for r in classified.where("label <> 0").select("flow_id", "label", "rule_position").collect():
        f = flows[r.flow_id]
        if not {f["sport"], f["dport"]} & ports[r.rule_position]:
            odd_ports.append((r.flow_id, f["sid"], f["proto"], f["sport"], f["dport"], r.label))
    assert rows(inspect_jobs.services_on_unexpected_ports(spark, folder)) == expected(odd_ports)
    items = sorted(inspect_jobs.limit_extracted_fields(spark, folder).collect(), key=lambda i: (i.flow_id, i.element, i.seq))
    wanted = {}
    for i in items:
        f = flows[i.flow_id]
        record = wanted.setdefault(i.flow_id, (f["ts"] // HOUR * HOUR, {"flow_id": i.flow_id, "sid": f["sid"], "label": i.label, "fields": {}}))
        record[1]["fields"].setdefault(i.element, []).append(i.value)
    written = {r.flow_id: (r.file_hour, json.loads(r.line)) for r in collected(inspect_jobs.export_dpi_lines(spark, folder))}
    assert written == wanted and wanted
