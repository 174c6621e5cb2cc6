"""Inspection, DNS, certificate and routing jobs against plain-Python versions of their rules."""

import hashlib
import json
import re
from collections import defaultdict

import pytest
from plain_tables import expected, rows, table
from flowtide.plans import dns_tls_jobs, flow_jobs, inspect_jobs

BASE_TYPES = {1: "A", 28: "AAAA", 5: "CNAME", 15: "MX", 2: "NS", 12: "PTR", 16: "TXT", 33: "SRV", 6: "SOA"}
DNSSEC_TYPES = {43: "DS", 46: "RRSIG", 47: "NSEC", 48: "DNSKEY", 50: "NSEC3", 51: "NSEC3PARAM"}


@pytest.fixture(params=["odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def text(payload):
    return None if payload is None else bytes(payload).decode("latin-1")


@pytest.mark.parametrize("types,query", [
    (BASE_TYPES, dns_tls_jobs.flatten_dns_records), (BASE_TYPES | DNSSEC_TYPES, dns_tls_jobs.flatten_dns_records_dnssec),
])
def test_dns_records(spark, folder, types, query):
    found = [
        (f["flow_id"], i, f["sid"], f["ts"], r["name"], r["rr_type"], types[r["rr_type"]], r["ttl"], r["section"], r["rcode"],
         r["authoritative"], r["data"])
        for f in table(folder, "dns_flows") for i, r in enumerate(f["records"] or [])
        if r and r["is_response"] and r["section"] in (1, 2, 3) and r["rr_type"] in types
    ]
    assert rows(query(spark, folder)) == expected(found) and found


def attribute(names, kind):
    return next((n["value"] for n in names or [] if n["type"] == kind), None)


def cert_time(value):
    import datetime as dt

    if not re.fullmatch(r"(\d\d)?\d{12}Z", value or "", re.A):
        return None
    digits = value[:-1] if len(value) == 15 else ("19" if value[:2] >= "50" else "20") + value[:-1]
    try:
        at = dt.datetime.strptime(digits, "%Y%m%d%H%M%S")
    except ValueError:
        return None
    return round((at - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6


def test_certificates(spark, folder):
    found, by = [], defaultdict(list)
    for f in table(folder, "tls_flows"):
        for i, c in enumerate(f["certs"] or []):
            found.append((
                f["flow_id"], i, f["sid"], f["ts"], f["server_name"], f["ja3"], f["ja3s"], c["serial"],
                attribute(c["issuer"], 3), attribute(c["issuer"], 10), attribute(c["subject"], 3), attribute(c["subject"], 10),
                cert_time(c["not_before"]), cert_time(c["not_after"]), c["key_algorithm"], c["key_length"],
                None if c["der"] is None else hashlib.sha256(c["der"]).hexdigest(),
            ))
            by[json.dumps(c["issuer"]), c["serial"]].append((f["ts"], f["flow_id"], i, c))
    assert rows(dns_tls_jobs.flatten_tls_certs_hashed(spark, folder)) == expected(found) and found
    assert rows(dns_tls_jobs.flatten_tls_certs(spark, folder)) == expected(f[:-1] for f in found)
    plain_issuer = lambda c: None if c["issuer"] is None else [(n["type"], n["value"]) for n in c["issuer"]]
    seen, flagged = [], []
    for (_, serial), sightings in by.items():
        sightings.sort(key=lambda s: s[:3])
        c, first, last, flows = sightings[0][3], sightings[0][0], sightings[-1][0], len({s[1] for s in sightings})
        seen.append((plain_issuer(c), serial, attribute(c["issuer"], 3), first, last, len(sightings), flows))
        before, after = cert_time(c["not_before"]), cert_time(c["not_after"])
        flags = (
            c["issuer"] == c["subject"], c["key_algorithm"] == "rsaEncryption" and c["key_length"] is not None and c["key_length"] < 2048,
            after is not None and after < last, before is not None and before > first,
        )
        if any(flags):
            flagged.append((plain_issuer(c), serial, attribute(c["subject"], 3), *flags, flows))
    assert rows(dns_tls_jobs.dedup_tls_certs(spark, folder)) == expected(seen)
    assert rows(dns_tls_jobs.tls_cert_hygiene(spark, folder)) == expected(flagged) and flagged


@pytest.fixture
def labelled(spark, folder):
    labels = {r.flow_id: r.label for r in inspect_jobs.classify_payloads(spark, folder).collect()}
    return [f | {"label": labels[f["flow_id"]], "fwd": text(f["payload"]), "rev": text(f["reverse_payload"])} for f in table(folder, "payload_flows")]


def test_text_protocols(spark, folder, labelled):
    banners, requests, commands = [], [], []
    for f in labelled:
        line = lambda t: re.match(r"[^\r\n]*", t)[0] if t and t.startswith("SSH-") else None
        if line(f["fwd"]) or line(f["rev"]):
            banners.append((f["flow_id"], f["sid"], line(f["fwd"]), line(f["rev"])))
        if f["proto"] == 17 and (m := re.match("\0([\1\2])([^\0]+)\0([^\0]+)\0", f["fwd"] or "")):
            requests.append((f["flow_id"], f["sid"], "read" if m[1] == "\1" else "write", m[2], m[3].lower()))
        if f["label"] in (110, 119, 194):
            lines = [x for x in (f["fwd"] or "").split("\r\n")[:-1] if x]
            for i, x in enumerate(lines, 1):
                command, _, argument = x.partition(" ")
                commands.append((f["flow_id"], f["label"], i, command.upper(), argument))
    assert rows(inspect_jobs.ssh_banners(spark, folder)) == expected(banners) and banners
    assert rows(inspect_jobs.tftp_requests(spark, folder)) == expected(requests)
    assert rows(inspect_jobs.text_protocol_commands(spark, folder)) == expected(commands) and commands


def test_smtp_sessions(spark, folder, labelled):
    found = []
    for f in labelled:
        if f["label"] != 25:
            continue
        lines, answers = (f["fwd"] or "").split("\r\n"), (f["rev"] or "").split("\r\n")
        inside = lambda name: [m[1] for x in lines if (m := re.match(rf"{name}: *<([^>]*)>", x, re.I))]
        found.append((
            f["flow_id"], next((a for a in answers if a.startswith("220")), None),
            any(a.upper() in ("250-STARTTLS", "250 STARTTLS") for a in answers), inside("MAIL FROM"), inside("RCPT TO"),
            [x[9:] for x in lines if x.lower().startswith("subject: ")],
            [t for t in re.split("[ \r\n<>]+", f["fwd"] or "") if re.match("https?://", t)],
        ))
    assert rows(inspect_jobs.extract_smtp_messages(spark, folder)) == expected(found) and found


def test_exposed_credentials_and_hosts(spark, folder):
    start = {f["flow_id"]: (f["sid"], f["ts"]) for f in table(folder, "payload_flows")}
    items = inspect_jobs.extract_payload_fields(spark, folder).collect()
    exposed, hosts, agents = defaultdict(list), defaultdict(set), defaultdict(set)
    for i in items:
        sid, ts = start[i.flow_id]
        if i.element in ("ftp_user", "ftp_pass", "imap_login", "authorization"):
            exposed[sid, i.element].append((i.flow_id, i.value, ts))
        if i.label == 80 and i.element == "host" and (host := i.value.strip(" \t").lower()):
            hosts[host].add(i.flow_id)
        if i.label == 80 and i.element == "user_agent":
            agents[i.flow_id].add(i.value)
    found = [(*key, len({x[0] for x in v}), len({x[1] for x in v}), min(x[2] for x in v), max(x[2] for x in v)) for key, v in exposed.items()]
    assert rows(inspect_jobs.cleartext_credentials(spark, folder)) == expected(found)
    found = [(host, len(flows), len(set().union(*(agents[f] for f in flows)))) for host, flows in hosts.items()]
    assert rows(inspect_jobs.http_host_summary(spark, folder)) == expected(found) and found


def test_records_go_to_the_output_of_their_kind(spark, folder):
    targets = {"flows": "flow", "dns": "dns", "tls": "tls", "dpi": "dpi", "other": "other", "invalid": "quarantine"}
    found = []
    for r in table(folder, "flow_lines"):
        try:
            value = json.loads(r["line"])
            kind = next(iter(value)) if isinstance(value, dict) and len(value) == 1 else "other"
            kind = kind if kind in targets else "other"
        except ValueError:
            kind = "invalid"
        found.append((r["path"], r["line_no"], kind, targets[kind]))
    assert rows(flow_jobs.route_spool_records(spark, folder)) == expected(found)
