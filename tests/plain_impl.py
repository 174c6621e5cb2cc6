"""Plain-Python versions of the spool checks and geo lookups, written straight
from the record rules with the standard library, used as test oracles."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re

INT_KEYS = [
    "vlanId", "protocolIdentifier", "sourceTransportPort", "destinationTransportPort",
    "octetTotalCount", "packetTotalCount", "dataByteCount", "payloadEntropy",
    "averageInterarrivalTime", "reverseOctetTotalCount", "reversePacketTotalCount",
    "reverseDataByteCount", "reversePayloadEntropy", "reverseAverageInterarrivalTime",
]
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?")
IPV4_RE = re.compile(r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}")
PRIVATE_RE = re.compile(r"^(10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)")


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_time(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = text[20:23] if len(text) > 20 else ""
    ms = int(frac.ljust(3, "0")) if frac else 0
    return base + dt.timedelta(milliseconds=ms)


def is_int(v):
    return type(v) is int and -(2**63) <= v < 2**63


def check_line(line):
    try:
        doc = json.loads(line, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(doc, dict) or not isinstance(doc.get("flows"), dict):
        return "no_flows", None
    f = doc["flows"]
    st, lt = parse_time(f.get("flowStartMilliseconds")), parse_time(f.get("flowEndMilliseconds"))
    if st is None or lt is None:
        return "bad_time", None
    s4, d4 = f.get("sourceIPv4Address"), f.get("destinationIPv4Address")
    if not isinstance(s4, str) or not isinstance(d4, str):
        return "bad_address", None
    if s4 == "" and not isinstance(f.get("sourceIPv6Address"), str):
        return "bad_address", None
    if d4 == "" and not isinstance(f.get("destinationIPv6Address"), str):
        return "bad_address", None
    if not all(is_int(f.get(k)) for k in INT_KEYS):
        return "bad_integer", None
    return None, f


def _reject(name):
    raise ValueError(name)


def ip_key(addr):
    if IPV4_RE.fullmatch(addr):
        return "%08x" % int(ipaddress.IPv4Address(addr))
    if "%" in addr:
        return None
    try:
        return "%032x" % int(ipaddress.IPv6Address(addr))
    except ValueError:
        return None


def family(addr):
    if IPV4_RE.fullmatch(addr):
        return 4
    return 6 if ip_key(addr) is not None else None


def is_private(addr):
    return bool(PRIVATE_RE.match(addr))


def parse_blocks(rows, value_of):
    """rows of (network, ...) -> list of (family, ip_network, value)."""
    out = []
    for r in rows:
        text = r[0].strip().lower()
        if "/" not in text:
            continue
        addr, plen = text.split("/", 1)
        fam = family(addr)
        if fam is None or not re.fullmatch(r"0|[1-9][0-9]{0,2}", plen):
            continue
        if int(plen) > (32 if fam == 4 else 128):
            continue
        net = ipaddress.ip_network(f"{addr}/{plen}", strict=False)
        out.append((fam, net, value_of(r), text))
    return out


def longest_match(addr, blocks):
    if is_private(addr):
        return None
    fam = family(addr)
    if fam is None:
        return None
    ip = ipaddress.ip_address(addr)
    best = None
    for bfam, net, value, text in blocks:
        if bfam == fam and ip in net:
            if best is None or net.prefixlen > best[0] or (net.prefixlen == best[0] and text < best[2]):
                best = (net.prefixlen, value, text)
    return None if best is None else best[1]
