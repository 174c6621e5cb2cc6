"""Reports over stored flow rows (the ``flow`` table).

Each function takes the stored rows as a DataFrame and returns a DataFrame.
Grouped reports rely on partial (map-side) aggregation before the shuffle, so a
hot group costs one small partial row per input partition. Top-k reports use
``orderBy(...).limit(k)``, which plans as a per-partition top-k and a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.functions.ip import is_private, with_ip_key
from flowtide.functions.rows import ranked_top
from flowtide.functions.timefmt import floor_to

BASELINE_END = "2024-04-04 00:00:00"


def _bytes():
    return F.col("sbytes") + F.col("dbytes")


def bytes_by_dest_asn_app(flows: DataFrame) -> DataFrame:
    """Flows and bytes per destination ASN and application label."""
    return flows.groupBy("dasn", "applabel").agg(
        F.min("dasnorg").alias("dasnorg"),
        F.count(F.lit(1)).alias("flows"),
        F.sum(_bytes()).alias("bytes"),
    ).select("dasn", "applabel", "dasnorg", "flows", "bytes")


def top_talkers(flows: DataFrame, k: int = 20) -> DataFrame:
    """Source addresses with the most bytes sent and received."""
    per = flows.groupBy("saddr").agg(
        F.sum(_bytes()).alias("bytes"), F.count(F.lit(1)).alias("flows")
    )
    ranked = ranked_top(per, [F.col("bytes").desc(), F.col("saddr").asc()], k)
    return ranked.select("rank", "saddr", "bytes", "flows")


def flow_volume_per_minute(flows: DataFrame) -> DataFrame:
    """Flows, bytes and packets per sensor and minute of flow start."""
    return flows.groupBy("sid", floor_to(F.col("stime"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(_bytes()).alias("bytes"),
        F.sum(F.col("spkts") + F.col("dpkts")).alias("packets"),
    )


def bytes_by_country_pair(flows: DataFrame) -> DataFrame:
    return flows.groupBy("scountry", "dcountry").agg(
        F.count(F.lit(1)).alias("flows"), F.sum(_bytes()).alias("bytes")
    )


def port_usage_by_protocol(flows: DataFrame) -> DataFrame:
    """Flows, distinct clients, bytes and first/last start per service port."""
    return flows.groupBy("proto", "dport").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("saddr").alias("clients"),
        F.sum(_bytes()).alias("bytes"),
        F.min("stime").alias("first_seen"),
        F.max("stime").alias("last_seen"),
    )


def external_peers_by_sensor(flows: DataFrame) -> DataFrame:
    """Per sensor, every public destination with contact window and volume."""
    return (
        flows.where(~is_private(F.col("daddr")))
        .groupBy("sid", "daddr")
        .agg(
            F.max("dasn").alias("dasn"),
            F.min("stime").alias("first_seen"),
            F.max("ltime").alias("last_seen"),
            F.count(F.lit(1)).alias("flows"),
            F.sum(_bytes()).alias("bytes"),
        )
    )


def port_scan_suspects(flows: DataFrame, threshold: int = 20) -> DataFrame:
    """Source/destination pairs touching many ports of one host in an hour."""
    return (
        flows.groupBy("saddr", "daddr", floor_to(F.col("stime"), 3600).alias("hour"))
        .agg(
            F.count_distinct("dport").alias("ports"),
            F.count(F.lit(1)).alias("flows"),
            F.count_if(F.col("dpkts") == 0).alias("failed"),
        )
        .where(F.col("ports") >= threshold)
    )


def approx_distinct_peers(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact flow count and HyperLogLog++ estimate of distinct destinations
    per source. rsd=0.01 keeps the 5% bound five standard errors away."""
    return flows.groupBy("saddr").agg(
        F.count(F.lit(1)).alias("flows"),
        F.approx_count_distinct("daddr", rsd).alias("peers"),
    )


def approx_flow_bytes_quantiles(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of flow size per application label."""
    q = F.percentile_approx(_bytes(), [0.5, 0.9, 0.99], accuracy)
    return (
        flows.groupBy("applabel")
        .agg(F.count(F.lit(1)).alias("flows"), q.alias("_q"))
        .select(
            "applabel",
            "flows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def ordered_gap_stats(df: DataFrame, keys: list[str], ts: str, chunk_seconds: int = 3600) -> DataFrame:
    """Count, sum and sum of squares of the gaps (seconds) between consecutive
    ``ts`` values of each key group, computed without one task per group.

    Rows are windowed per (key, time chunk), so a hot key spreads over as many
    tasks as it has chunks; the gap across each chunk boundary comes from a
    second, tiny window over one row per chunk."""
    secs = F.unix_micros(F.col(ts)) / F.lit(1_000_000.0)
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000))
    rows = df.select(*keys, secs.alias("_t"), chunk.alias("_chunk"))
    w = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    inner = rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(w))
    per_chunk = inner.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.sum("_gap").alias("_sg"),
        F.sum(F.col("_gap") * F.col("_gap")).alias("_sg2"),
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    edge = F.col("_first") - F.lag("_last").over(wc)
    per_chunk = per_chunk.withColumn("_edge", edge)
    return per_chunk.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        (F.coalesce(F.sum("_sg"), F.lit(0.0)) + F.coalesce(F.sum("_edge"), F.lit(0.0))).alias("gap_sum"),
        (
            F.coalesce(F.sum("_sg2"), F.lit(0.0))
            + F.coalesce(F.sum(F.col("_edge") * F.col("_edge")), F.lit(0.0))
        ).alias("gap_sq_sum"),
    )


def periodic_connection_suspects(
    flows: DataFrame, min_flows: int = 10, min_mean_gap_s: float = 1.0, max_cv: float = 0.1
) -> DataFrame:
    """Client/server pairs whose connection starts are near-evenly spaced."""
    keys = ["sid", "saddr", "daddr", "dport"]
    stats = ordered_gap_stats(flows, keys, "stime").where(F.col("n") >= min_flows)
    m = F.col("n") - 1
    mean = F.col("gap_sum") / m
    var = F.greatest(F.col("gap_sq_sum") / m - mean * mean, F.lit(0.0))
    out = stats.select(
        *keys,
        F.col("n").alias("flows"),
        mean.alias("mean_gap_s"),
        (F.sqrt(var) / mean).alias("cv"),
    )
    return out.where((F.col("mean_gap_s") >= min_mean_gap_s) & (F.col("cv") <= max_cv))


def services_first_seen_after_baseline(flows: DataFrame, baseline_end: str = BASELINE_END) -> DataFrame:
    """Services (proto, daddr, dport) whose first flow starts after the baseline."""
    first = F.min(F.struct("stime", "sid"))
    agg = flows.groupBy("proto", "daddr", "dport").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("saddr").alias("clients"),
    )
    cutoff = F.to_timestamp(F.lit(baseline_end + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return agg.where(F.col("_first.stime") >= cutoff).select(
        "proto",
        "daddr",
        "dport",
        F.col("_first.stime").alias("first_seen"),
        F.col("_first.sid").alias("first_sid"),
        "flows",
        "clients",
    )


def device_inventory(flows: DataFrame) -> DataFrame:
    """Per sensor, every private address at either end of a flow: when it was
    seen, its traffic, peers, the services it answered on and its applications.

    A flow from a device to itself counts once, with both directions' bytes."""
    service = F.concat_ws("/", "proto", "dport")
    source = F.struct(
        F.col("saddr").alias("device"), F.col("daddr").alias("peer"), F.col("sbytes").alias("out"),
        F.col("dbytes").alias("in"), F.lit(1).alias("flows"), F.lit(None).cast("string").alias("service"),
        F.when(F.col("applabel") != "", F.col("applabel")).alias("app"),
    )
    target = F.struct(
        F.col("daddr").alias("device"), F.col("saddr").alias("peer"), F.col("dbytes").alias("out"),
        F.col("sbytes").alias("in"), (F.col("saddr") != F.col("daddr")).cast("int").alias("flows"),
        F.when(F.col("dpkts") > 0, service).alias("service"), F.lit(None).cast("string").alias("app"),
    )
    ends = flows.select("sid", "stime", "ltime", F.explode(F.array(source, target)).alias("end")).select("sid", "stime", "ltime", "end.*")
    return ends.where(is_private(F.col("device"))).groupBy("sid", "device").agg(
        F.min("stime").alias("first_seen"),
        F.max("ltime").alias("last_seen"),
        F.sum("flows").alias("flows"),
        F.sum("out").alias("bytes_out"),
        F.sum("in").alias("bytes_in"),
        F.count_distinct("peer").alias("peers"),
        F.array_sort(F.collect_set("service")).alias("services"),
        F.array_sort(F.collect_set("app")).alias("apps"),
    )


def sensor_traffic_vs_baseline(flows: DataFrame, hours: int = 24) -> DataFrame:
    """Each sensor's hourly bytes against the median of the ``hours`` before,
    from the first hour that has so many behind it. Silent hours count as 0."""
    hourly = flows.groupBy("sid", floor_to(F.col("stime"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum(_bytes()).alias("bytes")
    )
    hourly = hourly.withColumn("_n", F.expr("unix_seconds(hour) div 3600"))
    by_hour = Window.partitionBy("sid").orderBy("_n")
    before = F.collect_list("bytes").over(by_hour.rangeBetween(-hours, -1))
    every = F.array_sort(F.concat("_before", F.array_repeat(F.lit(0).cast("long"), F.lit(hours) - F.size("_before"))))
    usual = (F.element_at(every, (hours + 1) // 2) + F.element_at(every, hours // 2 + 1)) / F.lit(2.0)
    first = F.min("_n").over(Window.partitionBy("sid"))
    compared = hourly.withColumns({"_before": before, "_first": first}).where(F.col("_n") - F.col("_first") >= hours)
    return compared.withColumn("usual_bytes", usual).select(
        "sid", "hour", "flows", "bytes", "usual_bytes", F.try_divide("bytes", "usual_bytes").alias("ratio")
    )


def last_before(events: DataFrame, facts: DataFrame, keys: list[str], order: list[str], chunk_seconds: int = 3600) -> DataFrame:
    """``events`` with ``fact``: the latest row of ``facts`` with the same keys at or before ``ts``, else null.

    Equal times of facts go by the ``order`` columns, the greatest last. Keys must not be
    null. Both sides are cut into time chunks, so a hot key spreads over many tasks; what
    holds at a chunk's start comes from one row per chunk."""
    chunk = F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).alias("_chunk")
    fact = F.struct("ts", *order, *[c for c in facts.columns if c not in (*keys, "ts", *order)])
    known = facts.select(*keys, "ts", chunk, fact.alias("_fact"), F.lit(None).alias("_event"))
    asked = events.select(*keys, "ts", chunk, F.lit(None).alias("_fact"), F.struct("*").alias("_event"))
    both = known.withColumn("_event", F.lit(None).cast(asked.schema["_event"].dataType)).unionByName(
        asked.withColumn("_fact", F.lit(None).cast(known.schema["_fact"].dataType))
    )
    # facts come before events of the same time
    within = Window.partitionBy(*keys, "_chunk").orderBy("ts", F.col("_event").isNotNull(), "_fact")
    held = both.withColumn("_held", F.last("_fact", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(*keys, "_chunk").agg(F.max("_fact").alias("_latest"))
    carried = chunks.select(*keys, "_chunk", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    return held.where(F.col("_event").isNotNull()).join(carried, [*keys, "_chunk"]).select(
        "_event.*", F.coalesce("_held", "_carried").alias("fact")
    )


def name_flows_by_dns(flows: DataFrame, records: DataFrame) -> DataFrame:
    """``flows`` (path, line_no, sid, stime, daddr) with the name that last
    resolved to the destination at the same sensor, and when it did.

    ``records`` are flattened DNS records; an answer holds until a later one."""
    columns = ["path", "line_no", "sid", "stime", "daddr"]
    asked = with_ip_key(flows.select(*columns), "daddr", "address").withColumn("ts", F.col("stime"))
    answers = with_ip_key(records.where(F.col("type_name").isin("A", "AAAA")), "data", "address").where(
        "address is not null and sid is not null and ts is not null"
    ).select("sid", "address", "ts", "flow_id", "idx", F.regexp_replace(F.lower("name"), r"\.\z", "").alias("name"))
    placed = "address is not null and sid is not null and ts is not null"
    named = last_before(asked.where(placed), answers, ["sid", "address"], ["flow_id", "idx"]).select(
        *columns, F.col("fact.name").alias("dns_name"), F.col("fact.ts").alias("answered_at")
    )
    nameless = asked.where(f"not ({placed})").select(
        *columns, F.lit(None).cast("string").alias("dns_name"), F.lit(None).cast("timestamp").alias("answered_at")
    )
    return named.unionByName(nameless)
