"""A plain-Python packet meter written from the flow rules, used as the test
oracle for the metering jobs."""

from __future__ import annotations

import math
from collections import defaultdict

IDLE_US, ACTIVE_US, MAX_PAYLOAD = 300_000_000, 1_800_000_000, 2048
LETTERS = [("C", 128), ("E", 64), ("U", 32), ("A", 16), ("P", 8), ("R", 4), ("S", 2), ("F", 1)]


def letters(v):
    return "".join(ch for ch, bit in LETTERS if v & bit)


def entropy(data: bytes) -> int:
    if not data:
        return 0
    counts = defaultdict(int)
    for b in data:
        counts[b] += 1
    h = -sum(c / len(data) * math.log2(c / len(data)) for c in counts.values())
    return min(255, int(math.floor(32 * h + 1e-9)))


def meter(packets):
    """packets: dicts with packet_id, sid, ts_us, vlan, proto, src, sport, dst,
    dport, ip_len, tcp_flags, payload. Returns {first_packet_id: flow dict}."""
    seen, conv = set(), defaultdict(list)
    for p in packets:
        if p["packet_id"] in seen:
            continue
        seen.add(p["packet_id"])
        a, b = (p["src"], p["sport"]), (p["dst"], p["dport"])
        key = (p["sid"], p["vlan"], p["proto"], frozenset([a, b]) if a != b else frozenset([a]))
        conv[key].append(p)
    flows = {}
    for pkts in conv.values():
        pkts.sort(key=lambda p: (p["ts_us"], p["packet_id"]))
        groups, cur = [], []
        for p in pkts:
            if cur:
                prev = cur[-1]
                rst = (prev["tcp_flags"] or 0) & 4
                active = p["ts_us"] - cur[0]["ts_us"] >= ACTIVE_US
                if p["ts_us"] - prev["ts_us"] > IDLE_US or rst or active:
                    groups.append((cur, "rst" if rst else ("active" if active else "idle")))
                    cur = []
            cur.append(p)
        groups.append((cur, "idle"))
        for g, cut in groups:
            f0 = g[0]
            fwd = [p for p in g if p["src"] == f0["src"] and p["sport"] == f0["sport"]]
            rev = [p for p in g if not (p["src"] == f0["src"] and p["sport"] == f0["sport"])]
            out = {
                "sid": f0["sid"], "vlan": f0["vlan"], "proto": f0["proto"], "saddr": f0["src"],
                "sport": f0["sport"], "daddr": f0["dst"], "dport": f0["dport"],
                "stime": g[0]["ts_us"], "ltime": max(p["ts_us"] for p in g), "packets": len(g),
                "cut": cut,
            }
            for pre, side in (("s", fwd), ("d", rev)):
                out[pre + "pkts"] = len(side)
                out[pre + "bytes"] = sum(p["ip_len"] for p in side)
                out[pre + "data"] = sum(len(p["payload"] or b"") for p in side)
                tcp = f0["proto"] == 6
                out[pre + "itcp"] = letters(side[0]["tcp_flags"] or 0) if tcp and side else ""
                u = 0
                for p in side[1:]:
                    u |= p["tcp_flags"] or 0
                out[pre + "utcp"] = letters(u) if tcp and len(side) > 1 else ""
                n = len(side)
                out[pre + "iat"] = (side[-1]["ts_us"] - side[0]["ts_us"]) // ((n - 1) * 1000) if n >= 2 else 0
                blob = b"".join(p["payload"] or b"" for p in side)[:MAX_PAYLOAD]
                out[pre + "entropy"] = entropy(blob)
            data_pkts = [p for p in g if p["payload"]][:8]
            bits = sum(1 << i for i, p in enumerate(data_pkts) if p in rev)
            out["spd"] = "%02x" % bits if data_pkts else ""
            fin_f = any((p["tcp_flags"] or 0) & 1 for p in fwd)
            fin_r = any((p["tcp_flags"] or 0) & 1 for p in rev)
            any_rst = any((p["tcp_flags"] or 0) & 4 for p in g)
            out["reason"] = "eof" if any_rst or (fin_f and fin_r) else ("active" if cut == "active" else "idle")
            flows[f0["packet_id"]] = out
    return flows
