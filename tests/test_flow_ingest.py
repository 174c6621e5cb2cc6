import duckdb
import pytest
from pyspark.sql import functions as F

import plain_impl as R
from flowtide.operators.validate import validate_flow_lines
from flowtide.plans import flow_jobs, ingest


def _lines(spark, rows):
    return spark.createDataFrame(
        [("/var/spool/flow/s1/f.json", i + 1, line) for i, line in enumerate(rows)],
        "path string, line_no bigint, line string",
    )


# A made-up collector line for these tests.
GOOD = (
    '{"flows":{"flowStartMilliseconds":"2024-04-01 00:00:00.5","flowEndMilliseconds":"2024-04-01 00:00:01",'
    '"vlanId":0,"protocolIdentifier":6,"sourceIPv4Address":"198.51.100.7","sourceIPv6Address":"",'
    '"sourceTransportPort":1,"destinationIPv4Address":"","destinationIPv6Address":"2001:db8::1",'
    '"destinationTransportPort":80,"octetTotalCount":-5,"reverseOctetTotalCount":2,"packetTotalCount":1,'
    '"reversePacketTotalCount":1,"dataByteCount":0,"reverseDataByteCount":0,"payloadEntropy":0,'
    '"reversePayloadEntropy":0,"averageInterarrivalTime":0,"reverseAverageInterarrivalTime":0,'
    '"unionTCPFlags":7,"ndpiL7Protocol":"Unknown","ndpiL7SubProtocol":"DNS"}}'
)


def test_first_failing_check_is_named(spark):
    rows = [
        GOOD,
        "",
        GOOD + " x",
        "{'flows':{}}",
        '{"stats":{}}',
        '{"flows":[]}',
        GOOD.replace("2024-04-01 00:00:00.5", "2024-04-01T00:00:00"),
        GOOD.replace('"sourceIPv4Address":"198.51.100.7"', '"sourceIPv4Address":null'),
        GOOD.replace('"destinationIPv6Address":"2001:db8::1"', '"destinationIPv6Address":1'),
        GOOD.replace('"vlanId":0', '"vlanId":"7"'),
        GOOD.replace('"vlanId":0', '"vlanId":1.0'),
        GOOD.replace('"vlanId":0', '"vlanId":9223372036854775808'),
        GOOD.replace('"vlanId":0', '"vlanId":null'),
        GOOD.replace('"vlanId":0,', ""),
    ]
    got = [r.reason for r in validate_flow_lines(_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [R.check_line(r)[0] for r in rows]
    assert got == [None, "not_json", "not_json", "not_json", "no_flows", "no_flows", "bad_time",
                   "bad_address", "bad_address", "bad_integer", "bad_integer", "bad_integer",
                   "bad_integer", "bad_integer"]


def test_normalised_values(spark):
    from flowtide.operators.validate import normalize_flows

    r = normalize_flows(_lines(spark, [GOOD])).first()
    assert (r.sid, r.saddr, r.daddr, r.sbytes, r.sutcp, r.spd, r.applabel) == (
        "s1", "198.51.100.7", "2001:db8::1", -5, "", "", "dns")
    assert r.stime.microsecond == 500000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_python_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = duckdb.execute(f"select path, line_no, line from '{folder}/flow_lines.parquet'").fetchall()
    exp = {(p, n): R.check_line(line)[0] for p, n, line in lines}
    got = {(r.path, r.line_no): r.reason for r in flow_jobs.validate_flow_lines(spark, folder).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_geo_lookup_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    asn = R.parse_blocks(
        duckdb.execute(f"select network, autonomous_system_number, autonomous_system_organization from '{folder}/asn_blocks.parquet'").fetchall(),
        lambda r: (r[1] or 0, (r[2] or "").lower()),
    )
    cc = R.parse_blocks(duckdb.execute(f"select network, iso_code from '{folder}/country_blocks.parquet'").fetchall(),
                        lambda r: (r[1] or "").lower())
    for r in flow_jobs.address_geo_lookup(spark, folder).collect():
        a = R.longest_match(r.addr, asn) or (0, "")
        c = R.longest_match(r.addr, cc) or ""
        assert (r.family, r.ip_key, r.is_private, r.asn, r.asn_org, r.country) == (
            R.family(r.addr), R.ip_key(r.addr), R.is_private(r.addr), a[0], a[1], c), r.addr


def test_enrichment_keeps_row_count_and_plans_no_nested_loop(spark, sf001):
    normalized = flow_jobs.normalize_flows(spark, sf001)
    ip_rows = normalized.where((F.col("saddr") != "") & (F.col("daddr") != "")).count()
    rows = flow_jobs.flow_rows(spark, sf001)
    assert rows.count() == ip_rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_missing_lookup_keeps_defaults(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/flow_lines.parquet")
    rows = ingest.stored_flows(spark, lines, None, None)
    agg = rows.agg(F.max("sasn"), F.max("dasn"), F.max("scountry"), F.max("dasnorg")).first()
    assert tuple(agg) == (0, 0, "", "")


def test_batch_ingest_is_idempotent_per_run(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/flow_lines.parquet")
    asn = spark.read.parquet(f"{sf001}/asn_blocks.parquet")
    cc = spark.read.parquet(f"{sf001}/country_blocks.parquet")
    flow, quarantine = str(tmp_path / "flow"), str(tmp_path / "quarantine")
    for _ in range(2):
        ingest.ingest_flow_files(spark, lines, asn, cc, flow, quarantine, run_id="run-1")
    stored = spark.read.parquet(flow)
    assert stored.count() == flow_jobs.flow_rows(spark, sf001).count()
    assert stored.select("ingest_ts").distinct().count() == 1
    bad = spark.read.parquet(quarantine)
    checked = flow_jobs.validate_flow_lines(spark, sf001)
    assert bad.count() == checked.where(~F.col("valid")).count()
    assert spark.sql("select count(*) from flow").first()[0] == stored.count()
