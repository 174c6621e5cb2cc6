import pandas as pd
import pytest

from flowtide.plans import flow_jobs
from flowtide.plans import flow_reports as reports


@pytest.fixture(scope="module")
def stored(spark, sf01):
    rows = flow_jobs.flow_rows(spark, sf01)
    return rows, rows.toPandas()


def _cmp(got, exp, keys):
    got = got.sort_values(keys).reset_index(drop=True)
    exp = exp.sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[exp.columns], exp, check_dtype=False)


def test_bytes_by_dest_asn_app(stored):
    df, pdf = stored
    pdf = pdf.assign(b=pdf.sbytes + pdf.dbytes)
    exp = pdf.groupby(["dasn", "applabel"]).agg(dasnorg=("dasnorg", "min"), flows=("b", "size"), bytes=("b", "sum")).reset_index()
    _cmp(reports.bytes_by_dest_asn_app(df).toPandas(), exp, ["dasn", "applabel"])


def test_top_talkers(stored):
    df, pdf = stored
    pdf = pdf.assign(b=pdf.sbytes + pdf.dbytes)
    exp = pdf.groupby("saddr").agg(bytes=("b", "sum"), flows=("b", "size")).reset_index()
    exp = exp.sort_values(["bytes", "saddr"], ascending=[False, True]).head(20).reset_index(drop=True)
    exp.insert(0, "rank", range(1, len(exp) + 1))
    _cmp(reports.top_talkers(df).toPandas(), exp, ["rank"])


def test_port_usage_and_scan(stored):
    df, pdf = stored
    pdf = pdf.assign(b=pdf.sbytes + pdf.dbytes)
    exp = pdf.groupby(["proto", "dport"]).agg(flows=("b", "size"), clients=("saddr", "nunique"), bytes=("b", "sum"),
                                                first_seen=("stime", "min"), last_seen=("stime", "max")).reset_index()
    _cmp(reports.port_usage_by_protocol(df).toPandas(), exp, ["proto", "dport"])
    scan = reports.port_scan_suspects(df, threshold=2).toPandas()
    pdf = pdf.assign(hour=pdf.stime.dt.floor("h"))
    e = pdf.groupby(["saddr", "daddr", "hour"]).agg(ports=("dport", "nunique"), flows=("b", "size"),
                                                    failed=("dpkts", lambda s: int((s == 0).sum()))).reset_index()
    _cmp(scan, e[e.ports >= 2], ["saddr", "daddr", "hour"])


def test_periodic_connections_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2024, 4, 1)
    rows = []
    # made-up flows: one pair every 60 s (periodic), one pair at random gaps, one hot repeated start
    for i in range(30):
        rows.append(("s1", "10.0.0.1", "198.51.100.1", 502, base + dt.timedelta(seconds=60 * i + (i % 3))))
    for i, g in enumerate([1, 500, 3, 7000, 2, 9, 4000, 10, 10, 300, 5, 77]):
        rows.append(("s1", "10.0.0.2", "198.51.100.1", 502, base + dt.timedelta(seconds=sum([1, 500, 3, 7000, 2, 9, 4000, 10, 10, 300, 5, 77][: i + 1]))))
    for i in range(12):
        rows.append(("s2", "10.0.0.3", "198.51.100.9", 80, base + dt.timedelta(hours=2 * i)))
    df = spark.createDataFrame(rows, "sid string, saddr string, daddr string, dport bigint, stime timestamp")
    got = {(r.saddr, r.flows): (r.mean_gap_s, r.cv) for r in reports.periodic_connection_suspects(df).collect()}
    exp = {}
    pdf = df.toPandas()
    for key, g in pdf.groupby(["sid", "saddr", "daddr", "dport"]):
        t = g.stime.sort_values().astype("int64").to_numpy() / 1e9
        gaps = pd.Series(t[1:] - t[:-1])
        mean, cv = gaps.mean(), gaps.std(ddof=0) / gaps.mean()
        if len(g) >= 10 and mean >= 1 and cv <= 0.1:
            exp[(key[1], len(g))] = (mean, cv)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k], rel=1e-6, abs=1e-9)


def test_approximate_reports_within_bounds(stored):
    df, pdf = stored
    peers = reports.approx_distinct_peers(df).toPandas().set_index("saddr")
    n = pdf.groupby("saddr").daddr.nunique()
    assert ((peers.peers - n).abs() <= (0.05 * n).clip(lower=1)).all()
    q = reports.approx_flow_bytes_quantiles(df).toPandas().set_index("applabel")
    sizes = pdf.assign(b=pdf.sbytes + pdf.dbytes).groupby("applabel").b
    for label, vals in sizes:
        v = vals.to_numpy()
        for col, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = q.loc[label, col]
            assert (v <= x).mean() >= qq - 0.01 and (v < x).mean() <= qq + 0.01
