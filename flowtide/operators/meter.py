"""Flow metering: captured packets to bidirectional flows.

A conversation is the packets of one (sid, vlan, proto) and unordered endpoint
pair, in (ts, packet_id) order. A packet starts a new flow when it is the
conversation's first, comes more than ``idle`` seconds after the previous
packet, follows a packet with RST set, or comes ``active`` seconds or more
after the current flow's first packet.

The active cut depends on each flow's own start, a chain through the whole
conversation that window functions cannot express. Only that chain walks a
conversation in one task, batch by batch over times and RST bits. Everything
else works on chunks of a minute, so a conversation with a large share of all
packets spreads over many tasks: the flows that reach into a chunk are joined to
its packets by a window, and one aggregation per flow gives all fields from
what each chunk contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtide.session import ship_package

IDLE_TIMEOUT_S = 300
ACTIVE_TIMEOUT_S = 1800
CHUNK_S = 60
MAX_PAYLOAD = 2048
FIN, SYN, RST = 1, 2, 4

# TCP flag letters, most significant bit first, as flow records write them.
FLAG_LETTERS = [("C", 128), ("E", 64), ("U", 32), ("A", 16), ("P", 8), ("R", 4), ("S", 2), ("F", 1)]


def data_length(packets: DataFrame) -> Column:
    """Payload bytes of a packet: ``data_len`` where the table has it (a capture
    may hold less than was sent), else the payload's own length."""
    length = F.col("data_len") if "data_len" in packets.columns else F.length("payload")
    return F.coalesce(length, F.lit(0)).cast("long")


def with_conversation(packets: DataFrame) -> DataFrame:
    a = F.struct(F.col("src").alias("addr"), F.col("sport").alias("port"))
    b = F.struct(F.col("dst").alias("addr"), F.col("dport").alias("port"))
    return packets.withColumn("_lo", F.least(a, b)).withColumn("_hi", F.greatest(a, b))


class _Walk(NamedTuple):
    """Where a conversation stands: its last packet, and the current flow's first one."""

    ts: int = 0
    rst: bool = False
    start_ts: int = 0
    start_id: int = 0
    start_lo: bool = False


def _flow_starts(idle_us: int, active_us: int):
    """Walks chunks (conv, chunk, first, p) sorted by conversation and time; ``first`` marks
    a conversation's first chunk, ``p`` its packets in order.

    Yields for each chunk the flows with packets in it: first packet's time, id and side, and
    how the flow before it ended if it starts here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = _Walk()
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("p")
            chunk_at = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
            packets = lists.flatten()
            ts, ids = (packets.field(c).to_numpy() for c in ("ts_us", "packet_id"))
            rst, lo = (packets.field(c).to_numpy(zero_copy_only=False) for c in ("rst", "from_lo"))
            fresh = np.zeros(len(ts), bool)
            fresh[chunk_at[batch.column("first").to_numpy(zero_copy_only=False)]] = True
            after_rst = np.append(now.rst, rst[:-1])
            starts = fresh | after_rst | (ts - np.append(now.ts, ts[:-1]) > idle_us)
            # active cuts, only within stretches that last that long
            at = np.flatnonzero(starts)
            begin = at if starts[0] else np.append(0, at)
            since = ts[begin] if starts[0] else np.append(now.start_ts, ts[at])
            end = np.append(begin[1:], len(ts))
            for i in np.flatnonzero(ts[end - 1] - since >= active_us):
                cut, start = begin[i], since[i]
                while (cut := cut + int(np.searchsorted(ts[cut : end[i]], start + active_us))) < end[i]:
                    starts[cut], start = True, ts[cut]
            at = np.flatnonzero(starts)
            flow_ts, flow_id, flow_lo = np.append(now.start_ts, ts[at]), np.append(now.start_id, ids[at]), np.append(now.start_lo, lo[at])
            how = np.where(after_rst[at], "rst", np.where(ts[at] - flow_ts[:-1] >= active_us, "active", "idle"))
            # flows that reach into a chunk from before
            into = np.flatnonzero(~starts[chunk_at])
            flow = np.append(np.searchsorted(at, chunk_at[into]), np.arange(len(at)) + 1)
            chunk = np.append(into, np.searchsorted(chunk_at, at, side="right") - 1)
            ended, how = np.append(into, flow_id[:-1]), np.append(np.full(len(into), ""), how)
            none = np.append(np.full(len(into), True), fresh[at])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv").take(pa.array(chunk)), batch.column("chunk").take(pa.array(chunk)),
                    pa.array(flow_ts[flow]), pa.array(flow_id[flow]), pa.array(flow_lo[flow]),
                    pa.array(ended, mask=none), pa.array(how.astype(object), pa.string(), mask=none),
                ],
                ["conv", "chunk", "ts_us", "packet_id", "from_lo", "ended", "cut"],
            )
            now = _Walk(int(ts[-1]), bool(rst[-1]), int(flow_ts[-1]), int(flow_id[-1]), bool(flow_lo[-1]))

    return run


def assign_flows(
    packets: DataFrame, idle: int = IDLE_TIMEOUT_S, active: int = ACTIVE_TIMEOUT_S
) -> DataFrame:
    """Packets with their flow: ``flow_pid``, the id of its first packet, and ``forward``,
    whether they come from that packet's sender. Rows that repeat a ``packet_id`` count once.

    Within the packet's chunk, ``dir_first`` marks its direction's first packet,
    ``data_ord`` numbers the flow's packets with payload (-1 without) and ``data_before``
    counts the payload bytes of its direction before it. Further rows, with
    ``is_packet`` false, say by which ``cut`` a flow ended."""
    ship_package(packets.sparkSession)
    pk = with_conversation(packets).withColumns({
        "ts_us": F.unix_micros("ts"), "plen": data_length(packets), "is_packet": F.lit(True),
        "from_lo": F.struct(F.col("src").alias("addr"), F.col("sport").alias("port")).eqNullSafe(F.col("_lo")),
        "conv": F.struct("sid", "vlan", "proto", "_lo", "_hi"),
    }).withColumn("chunk", F.floor(F.col("ts_us") / (CHUNK_S * 1_000_000))).drop("_lo", "_hi")
    rst = F.coalesce(F.col("tcp_flags").bitwiseAND(RST) != 0, F.lit(False)).alias("rst")
    chunks = pk.groupBy("conv", "chunk").agg(F.array_sort(F.collect_set(F.struct("ts_us", "packet_id", rst, "from_lo"))).alias("p"))
    in_order = Window.partitionBy("conv").orderBy("chunk")
    flows = chunks.withColumn("first", F.row_number().over(in_order) == 1).mapInArrow(
        _flow_starts(idle * 1_000_000, active * 1_000_000),
        f"conv {pk.schema['conv'].dataType.simpleString()}, chunk long, ts_us long, packet_id long, from_lo boolean, ended long, cut string",
    )
    both = pk.unionByName(flows.withColumn("is_packet", F.lit(False)), allowMissingColumns=True)
    # a flow's row comes right before its first packet, or first of all if it began earlier
    order = Window.partitionBy("conv", "chunk").orderBy("ts_us", "packet_id", "is_packet")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    row = F.struct("packet_id", "is_packet")
    both = both.withColumn("repeated", F.coalesce(F.lag(row).over(order) == row, F.lit(False))).where(~F.col("repeated"))
    lo, hi, plen = F.col("from_lo"), ~F.col("from_lo"), F.col("plen")
    so_far = F.struct(*[
        F.coalesce(F.sum(F.when(F.col("is_packet") & side, what)).over(before), F.lit(0)).alias(name)
        for name, side, what in (
            ("lo_n", lo, F.lit(1)), ("hi_n", hi, F.lit(1)), ("lo_bytes", lo, plen), ("hi_bytes", hi, plen), ("data", plen > 0, F.lit(1))
        )
    ])
    start = F.when(~F.col("is_packet"), F.struct("packet_id", "from_lo", "so_far"))
    both = both.withColumn("so_far", so_far).withColumn("flow", F.last(start, ignorenulls=True).over(upto))
    since = lambda name: F.col(f"so_far.{name}") - F.col(f"flow.so_far.{name}")
    return both.where(F.col("is_packet") | F.col("ended").isNotNull()).withColumns({
        "flow_pid": F.when(F.col("is_packet"), F.col("flow.packet_id")).otherwise(F.col("ended")),
        "forward": F.col("is_packet") & (lo == F.col("flow.from_lo")),
        "reverse": F.col("is_packet") & (lo != F.col("flow.from_lo")),
        "dir_first": F.when(lo, since("lo_n")).otherwise(since("hi_n")) == 0,
        "data_ord": F.when(plen > 0, since("data")).otherwise(-1),
        "data_before": F.when(lo, since("lo_bytes")).otherwise(since("hi_bytes")),
    }).drop("conv", "chunk", "from_lo", "repeated", "so_far", "flow", "ended")


@F.pandas_udf(T.LongType())
def _entropy_scaled(prefixes: pd.Series) -> pd.Series:
    """min(255, floor(32 * H)) of each byte string, H in bits per byte."""
    out = np.zeros(len(prefixes), dtype=np.int64)
    for i, b in enumerate(prefixes):
        if b is None or len(b) == 0:
            continue
        counts = np.bincount(np.frombuffer(bytes(b), dtype=np.uint8), minlength=256)
        p = counts[counts > 0] / len(b)
        h = float(-(p * np.log2(p)).sum())
        out[i] = min(255, int(np.floor(32 * h + 1e-9)))
    return pd.Series(out)


def flag_letters(flags: Column) -> Column:
    """TCP flag bits as letters in C E U A P R S F order."""
    return F.concat(
        *[F.when(flags.bitwiseAND(bit) != 0, F.lit(ch)).otherwise(F.lit("")) for ch, bit in FLAG_LETTERS]
    )


def _prefix(parts: Column, max_payload: int) -> Column:
    """The first bytes of (ts_us, packet_id, slice) parts joined in packet order."""
    joined = F.aggregate(F.array_sort(parts), F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["slice"]))
    return F.substring(joined, 1, max_payload)


# What is known of a flow before its fields are worked out, batch or stream: the first packet's
# ends, times in microseconds, and per direction (s forward, d reverse) counters, flag bits and
# the first payload bytes. ``directions`` has a bit for each of the first eight packets with payload.
SUMMARY = T.StructType()
for _name in ("sid", "src", "dst", "cut"):
    SUMMARY.add(_name, "string")
for _name in ("vlan", "proto", "sport", "dport", "first_packet_id", "first_us", "last_us", "packets", "n_data", "directions"):
    SUMMARY.add(_name, "long")
SUMMARY.add("rst", "boolean")
for _side in ("s", "d"):
    for _name in ("pkts", "bytes", "data", "first", "last", "init", "union"):
        SUMMARY.add(_side + _name, "long")
    SUMMARY.add(f"{_side}fin", "boolean").add(f"{_side}head", "binary")


def flow_summaries(assigned: DataFrame, max_payload: int = MAX_PAYLOAD) -> DataFrame:
    """One row of ``SUMMARY`` per flow, from one aggregation keyed by its first packet.

    Each chunk of a flow adds at most ``max_payload`` bytes and a packet, eight
    directions and one first packet per side to what is gathered for it."""
    flags, plen, ts_us = F.coalesce(F.col("tcp_flags"), F.lit(0)), F.col("plen"), F.col("ts_us")
    place = (ts_us, F.col("packet_id"))
    slice_ = F.substring("payload", 1, (F.lit(max_payload) - F.col("data_before")).cast("int")).alias("slice")
    in_prefix = (plen > 0) & (F.col("data_before") < max_payload)
    packet = F.col("is_packet")
    has = lambda bit: flags.bitwiseAND(bit) != 0

    def per_side(cond: Column, p: str) -> list[Column]:
        return [
            F.count_if(cond).alias(f"{p}pkts"),
            F.coalesce(F.sum(F.when(cond, F.col("ip_len"))), F.lit(0)).cast("long").alias(f"{p}bytes"),
            F.coalesce(F.sum(F.when(cond, plen)), F.lit(0)).cast("long").alias(f"{p}data"),
            F.min(F.when(cond, ts_us)).alias(f"{p}first"),
            F.max(F.when(cond, ts_us)).alias(f"{p}last"),
            F.array_sort(F.collect_list(F.when(cond & F.col("dir_first"), F.struct(*place, flags.alias("flags"))))).alias(f"_{p}firsts"),
            F.coalesce(F.bit_or(F.when(cond & ~F.col("dir_first"), flags)), F.lit(0)).alias(f"_{p}later"),
            F.max(cond & has(FIN)).alias(f"{p}fin"),
            F.collect_list(F.when(cond & in_prefix, F.struct(*place, slice_))).alias(f"_{p}parts"),
        ]

    ends = F.struct("sid", "vlan", "proto", "src", "sport", "dst", "dport")
    agg = assigned.groupBy(F.col("flow_pid").alias("first_packet_id")).agg(
        F.min_by(F.when(packet, ends), F.when(packet, F.struct(*place))).alias("_ends"),
        F.min(F.when(packet, ts_us)).alias("first_us"),
        F.max(F.when(packet, ts_us)).alias("last_us"),
        F.count_if(packet).alias("packets"),
        F.coalesce(F.max("cut"), F.lit("idle")).alias("cut"),
        F.max(packet & has(RST)).alias("rst"),
        F.slice(F.array_sort(F.collect_list(
            F.when(packet & F.col("data_ord").between(0, 7), F.struct(*place, F.col("reverse").alias("reverse")))
        )), 1, 8).alias("_data"),
        *per_side(F.col("forward"), "s"),
        *per_side(F.col("reverse"), "d"),
    ).select("*", "_ends.*")

    def later_flags(p: str) -> Column:
        others = F.slice(f"_{p}firsts", 2, F.greatest(F.size(f"_{p}firsts"), F.lit(1)))
        return F.aggregate(others, F.col(f"_{p}later"), lambda acc, x: acc.bitwiseOR(x["flags"]))

    done = {
        "n_data": F.size("_data").cast("long"),
        # one bit per packet, the first packet's lowest
        "directions": F.aggregate(F.reverse("_data"), F.lit(0).cast("long"), lambda acc, x: acc * 2 + x["reverse"].cast("long")),
    }
    for p in ("s", "d"):
        done |= {
            f"{p}init": F.get(f"_{p}firsts", F.lit(0))["flags"], f"{p}union": later_flags(p),
            f"{p}head": _prefix(F.col(f"_{p}parts"), max_payload),
        }
    return agg.withColumns(done).select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY.fields])


def flow_fields(summaries: DataFrame) -> DataFrame:
    """All metered fields of flows given as ``SUMMARY`` rows."""
    tcp = F.col("proto") == 6

    def letters(flags: str) -> Column:
        return F.when(tcp & F.col(flags).isNotNull(), flag_letters(F.col(flags))).otherwise(F.lit(""))

    def iat(p: str) -> Column:
        n = F.col(f"{p}pkts")
        gaps = F.floor((F.col(f"{p}last") - F.col(f"{p}first")) / ((n - 1) * F.lit(1000)))
        return F.when(n >= 2, gaps).otherwise(F.lit(0)).cast("long")

    reason = (
        F.when(F.col("rst") | (F.col("sfin") & F.col("dfin")), F.lit("eof"))
        .when(F.col("cut") == "active", F.lit("active"))
        .otherwise(F.lit("idle"))
    )
    return summaries.select(
        "sid", "vlan", "proto",
        F.col("src").alias("saddr"), "sport", F.col("dst").alias("daddr"), "dport",
        F.timestamp_micros("first_us").alias("stime"),
        F.timestamp_micros("last_us").alias("ltime"),
        "packets", "first_packet_id", "cut",
        "spkts", "dpkts", "sbytes", "dbytes", "sdata", "ddata",
        letters("sinit").alias("sitcp"),
        letters("sunion").alias("sutcp"),
        letters("dinit").alias("ditcp"),
        letters("dunion").alias("dutcp"),
        iat("s").alias("siat"),
        iat("d").alias("diat"),
        F.when(F.col("n_data") > 0, F.lower(F.lpad(F.hex("directions"), 2, "0"))).otherwise(F.lit("")).alias("spd"),
        _entropy_scaled(F.col("shead")).alias("sentropy"),
        _entropy_scaled(F.col("dhead")).alias("dentropy"),
        reason.alias("reason"),
    )


def metered_flows(assigned: DataFrame, max_payload: int = MAX_PAYLOAD) -> DataFrame:
    """Every metered field of every flow: endpoints and times, per-direction counters, TCP
    flags, inter-arrival means, payload directions, entropy and end reason."""
    return flow_fields(flow_summaries(assigned, max_payload))


FLOW_COLUMNS = [
    "sid", "vlan", "proto", "saddr", "sport", "daddr", "dport", "stime", "ltime",
    "packets", "first_packet_id", "cut",
]
