import duckdb
import pandas as pd
import pytest

from flowtide.operators import dns, tls
from flowtide.plans import dns_tls_jobs as J

CASES = [
    ("flatten_dns_records", dns.FLATTEN_DNS_RECORDS_SQL, ["flow_id", "idx"]),
    ("dedup_dns_answers", dns.DEDUP_DNS_ANSWERS_SQL, ["name", "rr_type", "data", "chunk"]),
    ("dns_errors_by_sensor_hour", dns.DNS_ERRORS_BY_SENSOR_HOUR_SQL, ["sid", "hour"]),
    ("top_dns_names", dns.TOP_DNS_NAMES_SQL, ["rank"]),
    ("ja3_server_names", tls.JA3_SERVER_NAMES_SQL, ["ja3"]),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("dns_flows", "tls_flows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


@pytest.mark.parametrize("name,sql,keys", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql, keys):
    folder = request.getfixturevalue(which)
    got = getattr(J, name)(spark, folder).toPandas()
    exp = _duck(folder, sql)
    for c in exp.columns:
        if str(exp[c].dtype).startswith("datetime64"):
            exp[c] = exp[c].dt.tz_localize(None) if exp[c].dt.tz is not None else exp[c]
    got = got[list(exp.columns)].sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


def test_dedup_chunk_boundary(spark):
    import datetime as dt

    # made-up answers: 1023, 1024 and 1025 hits of three names
    rows = []
    fid = 0
    for name, n in (("a.example", 1023), ("b.example", 1024), ("c.example", 1025)):
        for i in range(n):
            rows.append((fid, 0, "s", dt.datetime(2024, 4, 1) + dt.timedelta(seconds=i), name, 1, "192.0.2.1"))
            fid += 1
    hits = spark.createDataFrame(rows, "flow_id long, idx int, sid string, ts timestamp, name string, rr_type int, data string")
    got = sorted((r.name, r.chunk, r.hits) for r in dns.dedup_dns_answers(hits).collect())
    assert got == [("a.example", 0, 1023), ("b.example", 0, 1024), ("c.example", 0, 1024), ("c.example", 1, 1)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dedup_tls_certs_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(
        (r.serial, len(r.issuer), r.issuer_cn, r.observations, r.flows) for r in J.dedup_tls_certs(spark, folder).collect()
    )
    exp_df = _duck(folder, tls.DEDUP_TLS_CERTS_SQL)
    exp = sorted(
        (r.serial, len(r.issuer), None if pd.isna(r.issuer_cn) else r.issuer_cn, r.observations, r.flows)
        for r in exp_df.itertuples()
    )
    assert got == exp
