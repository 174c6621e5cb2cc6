import duckdb
import pytest
from pyspark.sql import functions as F

import plain_impl as R
import brute_meter as RM
from flowtide.operators import export as E
from flowtide.operators import meter as M
from flowtide.plans import export_jobs, meter_jobs

FIELDS = ["sid", "vlan", "proto", "saddr", "sport", "daddr", "dport", "packets", "cut", "spkts", "dpkts",
          "sbytes", "dbytes", "sdata", "ddata", "sitcp", "sutcp", "ditcp", "dutcp", "siat", "diat",
          "sentropy", "dentropy", "spd", "reason"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_meter_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    cols = ["packet_id", "sid", "ts_us", "vlan", "proto", "src", "sport", "dst", "dport", "ip_len", "tcp_flags", "payload"]
    rows = duckdb.execute(
        "select packet_id, sid, epoch_us(ts), vlan, proto, src, sport, dst, dport, ip_len, tcp_flags, payload "
        f"from '{folder}/packets.parquet'"
    ).fetchall()
    exp = RM.meter([dict(zip(cols, r)) for r in rows])
    got = meter_jobs.metered(spark, folder).withColumn("st", F.unix_micros("stime")).withColumn("lt", F.unix_micros("ltime")).collect()
    assert {r.first_packet_id for r in got} == set(exp)
    for r in got:
        e = exp[r.first_packet_id]
        assert [r[k] for k in FIELDS] + [r.st, r.lt] == [e[k] for k in FIELDS] + [e["stime"], e["ltime"]]


def test_meter_cuts_on_made_up_packets(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 4, 1)

    # made-up packets of one conversation for the test
    def p(pid, sec, src, sport, dst, dport, flags, payload=b""):
        return (pid, "s", t0 + dt.timedelta(seconds=sec), None, 6, src, sport, dst, dport, 40 + len(payload), flags, payload)

    rows = [
        p(1, 0, "a", 1, "b", 2, 2), p(2, 1, "b", 2, "a", 1, 18, b"xy"), p(3, 301, "a", 1, "b", 2, 16),  # exactly 300 s: same flow
        p(4, 602, "a", 1, "b", 2, 16),                                        # 301 s gap: new flow
        p(5, 603, "b", 2, "a", 1, 4), p(6, 604, "a", 1, "b", 2, 16),          # RST then new flow
        p(6, 604, "a", 1, "b", 2, 16),                                        # repeated packet row
    ] + [p(10 + i, 700 + 250 * i, "a", 1, "b", 2, 16) for i in range(9)]    # cut at 1800 s from start
    df = spark.createDataFrame(rows, "packet_id long, sid string, ts timestamp, vlan long, proto long, src string, sport long, dst string, dport long, ip_len long, tcp_flags int, payload binary")
    flows = M.metered_flows(M.assign_flows(df)).orderBy("first_packet_id").collect()
    assert [(f.first_packet_id, f.packets, f.cut) for f in flows] == [
        (1, 3, "idle"), (4, 2, "rst"), (6, 8, "active"), (17, 2, "idle")]
    assert flows[0].sitcp == "S" and flows[0].ditcp == "AS" and flows[0].sutcp == "A" and flows[0].spd == "01"
    assert flows[1].reason == "eof" and flows[2].reason == "active"


def test_a_long_conversation_spreads_over_tasks(spark):
    import datetime as dt
    import random

    # made-up packets: one conversation over ten hours, with short and long silences, beside small ones
    rng, t0, at, rows = random.Random(4), dt.datetime(2024, 4, 1), 0.0, []
    for i in range(1500):
        at += rng.choice([0, 0.5, 5, 20, 60, 299, 300, 301] if i % 3 == 0 else [1, 2])
        ends = [("a", 1), ("b", 2)] if rng.random() < 0.6 else [("b", 2), ("a", 1)]
        if i % 10 == 0:
            ends = [(f"c{i % 7}", 5), ("b", 2)]
        flags = rng.choice([16, 16, 16, 24, 2]) | (4 if rng.random() < 0.01 else 0)
        payload = bytes(rng.choices(range(20), k=rng.choice([0, 10, 700])))
        rows.append((i, "s", t0 + dt.timedelta(seconds=at), None, 6, *ends[0], *ends[1], 40 + len(payload), flags, payload))
    rng.shuffle(rows)
    cols = "packet_id long, sid string, ts timestamp, vlan long, proto long, src string, sport long, dst string, dport long, ip_len long, tcp_flags int, payload binary"
    df = spark.createDataFrame(rows + rows[:50], cols)
    names = [c.split()[0] for c in cols.split(", ")]
    exp = RM.meter([dict(zip(names, r)) | {"ts_us": round((r[2] - t0).total_seconds() * 1e6)} for r in rows])
    # the walk goes on from batch to batch, and small partitions stay apart
    changed = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        assigned = M.assign_flows(df)
        got = M.metered_flows(assigned).collect()
        tasks = assigned.where("is_packet and src in ('a', 'b') and dst in ('a', 'b')").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.first_packet_id: [r[k] for k in FIELDS] for r in got} == {i: [e[k] for k in FIELDS] for i, e in exp.items()}
    assert {e["cut"] for e in exp.values()} == {"idle", "rst", "active"}
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 0.6 * len(rows)


def test_exported_lines_round_trip_through_ingest(spark, sf001):
    from flowtide.operators.validate import normalize_flows, validate_flow_lines

    metered = export_jobs.metered_flows(spark, sf001).persist()
    lines = export_jobs.spool_lines_of(E.flow_json_lines(metered), "/spool/flow")
    assert validate_flow_lines(lines).where(~F.col("valid")).count() == 0
    back = normalize_flows(lines).select(F.col("line_no").alias("first_packet_id"), "sbytes", "dpkts", "sentropy", "spd", "reason", "vlan")
    want = metered.select("first_packet_id", "sbytes", "dpkts", "sentropy", "spd", "reason", F.coalesce("vlan", F.lit(0)).alias("vlan"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    cache = export_jobs.spool_lines_of(E.flow_json_lines(metered, "cache"), "/spool/flow")
    reasons = {r.reason for r in validate_flow_lines(cache).collect()}
    assert reasons <= {None, "bad_address"}


def test_rotation_counts_every_flow(spark, sf001):
    summary = export_jobs.rotate_flow_exports(spark, sf001)
    flows = meter_jobs.assemble_flows(spark, sf001).count()
    assert summary.agg(F.sum("lines")).first()[0] == flows
    assert summary.where(F.second("interval_start") % 10 != 0).count() == 0


def test_rotated_and_hourly_files_are_whole(spark, sf001, tmp_path):
    import os

    from flowtide.operators import dns
    from flowtide.plans import dns_tls_jobs

    lines = E.flow_json_lines(export_jobs.metered_flows(spark, sf001))
    E.write_rotated_flow_lines(lines, str(tmp_path / "flows"))
    folders = [d for d in os.listdir(tmp_path / "flows") if d.startswith("file=")]
    summary = export_jobs.rotate_flow_exports(spark, sf001)
    assert len(folders) == summary.count()
    for d in folders:
        assert len([f for f in os.listdir(tmp_path / "flows" / d) if f.startswith("part-")]) == 1
    back = spark.read.text(str(tmp_path / "flows"))
    assert back.count() == lines.count()
    dedup = dns_tls_jobs.export_dns_dedup_lines(spark, sf001)
    E.write_hourly_lines(dedup, str(tmp_path / "dns"), "dns")
    assert spark.read.text(str(tmp_path / "dns")).count() == dedup.count()
    assert dns.MAX_HITS == 1024
