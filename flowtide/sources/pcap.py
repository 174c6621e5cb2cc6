"""Classic packet-capture (libpcap) files to one row per record.

Captures are decoded in parallel, one file at a time: Ethernet with an optional
802.1Q tag, IPv4 or IPv6, and the ports of TCP and UDP. What cannot be used is
marked with its ``problem`` instead of ending the job, so that it can be counted.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide.session import ship_package

RECORDS = (
    "packet_id long, file_id long, frame long, sid string, ts_us long, problem string, vlan long, proto long, "
    "src string, sport long, dst string, dport long, ip_len long, data_len long, tcp_flags int, payload binary"
)
FRAME_BITS = 32  # a packet's id is its file's id and, in these lower bits, its number in the file
MAGIC = {  # first four bytes: byte order and fractions per microsecond
    b"\xd4\xc3\xb2\xa1": ("<", 1), b"\xa1\xb2\xc3\xd4": (">", 1),
    b"\x4d\x3c\xb2\xa1": ("<", 1000), b"\xa1\xb2\x3c\x4d": (">", 1000),
}
ETHERNET = 1
TCP, UDP, ICMP, ICMPV6, FRAGMENT = 6, 17, 1, 58, 44
EXTENSIONS = {0, 43, FRAGMENT, 60}  # hop-by-hop, routing, fragment and destination options


def records_of(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Microseconds and frame of each whole record; ValueError without an Ethernet capture's header."""
    order, fraction = MAGIC.get(data[:4], ("", 0))
    if not order or len(data) < 24 or struct.unpack_from(f"{order}I", data, 20)[0] & 0x0FFFFFFF != ETHERNET:
        raise ValueError("no Ethernet capture")
    at = 24
    while at + 16 <= len(data):
        seconds, part, size, _ = struct.unpack_from(f"{order}IIII", data, at)
        at += 16 + size
        if at > len(data):
            break
        yield seconds * 1_000_000 + part // fraction, data[at - size : at]


def ipv6_text(address: bytes) -> str:
    """Canonical text in hex groups, the first longest run of zero groups cut."""
    groups = struct.unpack("!8H", address)
    length, start = max(
        ((next((n for n in range(8 - i) if groups[i + n]), 8 - i), -i) for i in range(8)), default=(0, 0)
    )
    text = [f"{g:x}" for g in groups]
    if length < 2:
        return ":".join(text)
    return ":".join(text[:-start]) + "::" + ":".join(text[length - start :])


def decode_frame(frame: bytes) -> tuple | str:
    """(vlan, proto, src, sport, dst, dport, ip_len, data_len, tcp_flags, payload), or what is wrong.

    Lengths follow the IP header, not the captured bytes: padding is no payload, and
    a frame cut behind its headers counts in full.
    """
    if len(frame) < 14:
        return "cut"
    kind, at, vlan = struct.unpack_from("!H", frame, 12)[0], 14, None
    if kind == 0x8100 and len(frame) >= 18:
        tag, kind = struct.unpack_from("!HH", frame, 14)
        vlan, at = tag & 0x0FFF, 18
    start, later = at, False
    if kind == 0x0800:
        if len(frame) < at + 20:
            return "cut"
        size = (frame[at] & 0x0F) * 4
        ip_len, _, fragment = struct.unpack_from("!HHH", frame, at + 2)
        proto, later = frame[at + 9], bool(fragment & 0x1FFF)
        src, dst = (".".join(map(str, frame[i : i + 4])) for i in (at + 12, at + 16))
        at += size
        if size < 20:
            return "malformed"
    elif kind == 0x86DD:
        if len(frame) < at + 40:
            return "cut"
        ip_len, proto = struct.unpack_from("!HB", frame, at + 4)
        ip_len += 40
        src, dst = ipv6_text(frame[at + 8 : at + 24]), ipv6_text(frame[at + 24 : at + 40])
        at += 40
        while proto in EXTENSIONS and not later:
            if len(frame) < at + 8:
                return "cut"
            later = proto == FRAGMENT and struct.unpack_from("!H", frame, at + 2)[0] >> 3 > 0
            size = 8 if proto == FRAGMENT else 8 * (frame[at + 1] + 1)
            proto, at = frame[at], at + size
    else:
        return "not IP"
    if len(frame) < at:
        return "cut"
    end, body = start + ip_len, at
    sport = dport = flags = None
    if proto in (TCP, UDP) and not later:
        if len(frame) < at + (20 if proto == TCP else 8):
            return "cut"
        sport, dport = struct.unpack_from("!HH", frame, at)
        if proto == TCP:
            flags = frame[at + 13]
        at += (frame[at + 12] >> 4) * 4 if proto == TCP else 8
        body = at
    elif proto in (ICMP, ICMPV6):
        body += 8
    return vlan, proto, src, sport, dst, dport, ip_len, max(end - at, 0), flags, frame[body:end]


def file_numbers(files: DataFrame, name_col: str) -> DataFrame:
    """``name_col`` and ``file_id``, the file's number from 0 in order of its name.

    Only the names meet in one task, about as many as the driver lists anyway."""
    number = F.row_number().over(Window.orderBy(name_col)) - 1
    return F.broadcast(files.select(name_col).distinct().select(name_col, number.cast("long").alias("file_id")))


def decode_captures(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (file_id below 2^31, sid, content), numbered from 1 within its file.

    A file that is no Ethernet capture gives one row with frame 0. Rows without a ``problem`` are IP
    packets with the columns that metering reads, and ``data_len``, their payload's full length.
    """
    ship_package(files.sparkSession)
    names = [part.split()[0] for part in RECORDS.split(", ")]
    empty = (None,) * 10

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, sid, content in zip(batch["file_id"], batch["sid"], batch["content"]):
                rows, first = [], file_id << FRAME_BITS
                try:
                    for n, (ts, frame) in enumerate(records_of(bytes(content or b"")), 1):
                        found = decode_frame(frame)
                        problem, fields = (found, empty) if isinstance(found, str) else (None, found)
                        rows.append((first + n, file_id, n, sid, ts, problem, *fields))
                except ValueError as error:
                    rows = [(first, file_id, 0, sid, None, str(error), *empty)]
                yield pd.DataFrame(rows, columns=names, dtype=object)

    decoded = files.select("file_id", "sid", "content").mapInPandas(run, RECORDS)
    return decoded.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


def read_capture_files(spark: SparkSession, path: str, glob: str = "*.pcap") -> DataFrame:
    """Every capture file under ``path`` matching ``glob``, one row per IP packet.

    The sensor is the folder that holds the file; files are numbered by path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    named = files.select("path", "content").join(file_numbers(files, "path"), "path")
    packets = decode_captures(named.withColumn("sid", F.element_at(F.split("path", "/"), -2))).where("problem is null")
    return packets.select(
        "packet_id", "sid", "ts", "vlan", "proto", "src", "sport", "dst", "dport", "ip_len", "tcp_flags", "payload"
    )
