"""Captures built frame by frame, and flows across files."""

import datetime as dt
import ipaddress
import struct

from flowtide.plans.meter_jobs import flows_of_captures, skipped_in_captures
from flowtide.sources.pcap import decode_frame, ipv6_text, read_capture_files, records_of

MAC = bytes(12)


def tcp(sport, dport, flags=16, options=b""):
    return struct.pack("!HHIIBBHHH", sport, dport, 0, 0, (5 + len(options) // 4) << 4, flags, 0, 0, 0) + options


def ipv4(body, proto=6, src="10.0.0.1", dst="10.0.0.2", fragment=0, options=b"", length=None):
    size = 20 + len(options)
    head = struct.pack("!BBHHHBBH", 0x40 | size // 4, 0, length or size + len(body), 0, fragment, 64, proto, 0)
    return b"\x08\x00" + head + ipaddress.ip_address(src).packed + ipaddress.ip_address(dst).packed + options + body


def ipv6(body, proto=17):
    return b"\x86\xdd" + struct.pack("!IHBB", 6 << 28, len(body), proto, 64) + bytes(15) + b"\x01" + bytes(15) + b"\x02" + body


def capture(frames, order="<", magic=0xA1B2C3D4, link=1):
    """``frames``: (microseconds, frame); the magic number with nanoseconds gives those."""
    fraction = 1000 if magic == 0xA1B23C4D else 1
    out = struct.pack(f"{order}IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for us, frame in frames:
        out += struct.pack(f"{order}IIII", us // 10**6, us % 10**6 * fraction, len(frame), len(frame)) + frame
    return out


def test_lengths_follow_the_ip_header():
    padded = MAC + ipv4(tcp(1, 2)) + bytes(6)
    assert decode_frame(padded) == (None, 6, "10.0.0.1", 1, "10.0.0.2", 2, 40, 0, 16, b"")
    cut = MAC + b"\x81\x00\x20\x07" + ipv4(tcp(1, 2, options=bytes(8)) + b"abc", options=bytes(4), length=1000)
    assert decode_frame(cut) == (7, 6, "10.0.0.1", 1, "10.0.0.2", 2, 1000, 1000 - 24 - 28, 16, b"abc")
    assert decode_frame(MAC + ipv4(b"rest", fragment=9))[3:8] == (None, "10.0.0.2", None, 24, 4)
    behind = struct.pack("!BBH", 17, 0, 0) + bytes(4) + struct.pack("!HHHH", 5, 6, 9, 0) + b"x"
    assert decode_frame(MAC + ipv6(behind, proto=0)) == (None, 17, "::1", 5, "::2", 6, 57, 1, None, b"x")


def test_what_cannot_be_decoded_is_named():
    assert decode_frame(MAC + b"\x08\x06" + bytes(28)) == "not IP"
    assert [decode_frame((MAC + ipv4(tcp(1, 2)))[:n]) for n in (10, 20, 40)] == ["cut"] * 3
    assert decode_frame(MAC + ipv4(b"\x00\x01\x00", proto=17)) == "cut"


def test_ipv6_text_is_canonical():
    for text in ("::", "::1", "2001:db8::1:0:0:1", "1:0:2:3:4:5:6:7", "::ffff:102:304", "1::", "0:0:1::", "fe80::a"):
        address = ipaddress.IPv6Address(text)
        assert ipv6_text(address.packed) == ("::ffff:102:304" if address.ipv4_mapped else str(address))


def test_records_of_both_orders_and_stamps():
    for order in "<>":
        for magic in (0xA1B2C3D4, 0xA1B23C4D):
            data = capture([(1_500_001, b"one"), (2_000_000, b"second")], order, magic)
            assert list(records_of(data)) == [(1_500_001, b"one"), (2_000_000, b"second")]
            assert len(list(records_of(data[:-1]))) == 1


def test_flows_go_on_in_the_next_file(spark):
    there, back = MAC + ipv4(tcp(1000, 80) + b"get"), MAC + ipv4(tcp(80, 1000), src="10.0.0.2", dst="10.0.0.1") + bytes(6)
    files = [
        (500_000_000_007, "s1", capture([(0, there), (10**6, MAC + b"\x08\x06" + bytes(28))])),
        (500_000_000_009, "s1", capture([(5 * 10**6, back), (400 * 10**6, there)])),
        (1, "s1", b""), (2, "s1", capture([], link=101)), (3, "s1", None),
    ]
    table = spark.createDataFrame(files, "file_id long, sid string, content binary")
    rows = sorted(flows_of_captures(table).collect(), key=lambda r: r.file_id)
    assert [(r.file_id, r.frame, r.saddr, r.sport, r.spkts, r.dpkts, r.sbytes, r.dbytes, r.sdata, r.ddata, r.cut) for r in rows] == [
        (500_000_000_007, 1, "10.0.0.1", 1000, 1, 1, 43, 40, 3, 0, "idle"),
        (500_000_000_009, 2, "10.0.0.1", 1000, 1, 0, 43, 0, 3, 0, "idle"),
    ]
    assert rows[0].ltime - rows[0].stime == dt.timedelta(seconds=5)
    assert {tuple(r) for r in skipped_in_captures(table).collect()} == {("no Ethernet capture", 3, 0), ("not IP", 0, 1)}


def test_files_on_disk(spark, tmp_path):
    for sensor, name in (("0012", "b"), ("0012", "a"), ("s2", "c")):
        (tmp_path / sensor).mkdir(exist_ok=True)
        (tmp_path / sensor / f"{name}.pcap").write_bytes(capture([(10, MAC + ipv4(tcp(1, 2) + name.encode()))] * 2))
    (tmp_path / "s2" / "broken.pcap").write_bytes(b"no capture")
    rows = read_capture_files(spark, str(tmp_path)).orderBy("packet_id").collect()
    assert [(r.sid, bytes(r.payload)) for r in rows] == [("0012", b"a")] * 2 + [("0012", b"b")] * 2 + [("s2", b"c")] * 2
