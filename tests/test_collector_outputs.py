"""Files of several outputs, written whole and safe to write again."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flowtide.plans import collector_outputs as C
from flowtide.plans import dns_tls_jobs, export_jobs, inspect_jobs


def visible(at):
    found = {p: p.read_text() for p in at.rglob("*") if p.is_file() and not any(n[0] == "." for n in p.relative_to(at).parts)}
    return {str(p.relative_to(at)): text for p, text in found.items()}


def test_records_add_up_to_each_source(spark, sf001):
    found = C.write_collector_outputs(spark, sf001).groupBy("output").agg(F.sum("records").alias("n"), F.count_distinct("interval_start", "file").alias("f"), F.count("*").alias("rows"))
    found = {r.output: r for r in found.collect()}
    sources = {
        "flow": export_jobs.export_flow_json_cache, "dns": dns_tls_jobs.export_dns_dedup_lines,
        "tls": dns_tls_jobs.dedup_tls_certs, "dpi": inspect_jobs.export_dpi_lines,
    }
    assert {name: r.n for name, r in found.items()} == {name: query(spark, sf001).count() for name, query in sources.items()}
    assert all(r.f == r.rows for r in found.values())


def test_certificate_lines_hold_their_columns(spark, sf001):
    lines = [json.loads(r.line) for r in C.collector_outputs(spark, sf001)["tls"][0].collect()]
    rows = dns_tls_jobs.dedup_tls_certs(spark, sf001)
    assert all(list(line) == rows.columns for line in lines)
    assert sorted((x["serial"] or "", x["observations"]) for x in lines) == sorted((r.serial or "", r.observations) for r in rows.collect())
