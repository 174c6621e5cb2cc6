"""Address parsing as Column expressions.

Spark has no IP type, so an address becomes a fixed-width lower-case hex key:
8 digits for IPv4 and 32 for IPv6. Text order of keys is numeric order, which
lets range lookups compare strings. Everything here is built from JVM-side
string functions (no Python per row, no higher-order functions), so it stays
inside whole-stage code generation. Keys are added as staged columns
(``with_ip_key``) because one nested expression would repeat its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal octet 0-255 with no leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    """The IPv6 text grammar of RFC 4291 section 2.2 (as written out in
    RFC 3986), with an optional dotted IPv4 tail. Expects lower-case text."""
    h = "[0-9a-f]{1,4}"
    ls32 = f"(?:{h}:{h}|{IPV4_PATTERN})"

    def rep(n: int) -> str:
        return f"(?:{h}:){{{n}}}" if n else ""

    def upto(n: int) -> str:
        # [ *n( h16 ":" ) h16 ]
        return f"(?:(?:{h}:){{0,{n}}}{h})?" if n >= 0 else ""

    forms = [
        f"{rep(6)}{ls32}",
        f"::{rep(5)}{ls32}",
        f"(?:{h})?::{rep(4)}{ls32}",
        f"{upto(1)}::{rep(3)}{ls32}",
        f"{upto(2)}::{rep(2)}{ls32}",
        f"{upto(3)}::{h}:{ls32}",
        f"{upto(4)}::{ls32}",
        f"{upto(5)}::{h}",
        f"{upto(6)}::",
    ]
    return "(?:" + "|".join(forms) + ")"


IPV6_PATTERN = _ipv6_pattern()

# Private ranges as the flow logger defines them: a text prefix test only.
PRIVATE_PREFIX_PATTERN = r"^(?:10\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.)"


def is_ipv4(addr: Column) -> Column:
    return addr.rlike(rf"^{IPV4_PATTERN}\z")


def is_ipv6(addr: Column) -> Column:
    return F.lower(addr).rlike(rf"^{IPV6_PATTERN}\z")


def ip_family(addr: Column) -> Column:
    """4 for dotted IPv4 text, 6 for IPv6 text in any case, else null."""
    return (
        F.when(is_ipv4(addr), F.lit(4))
        .when(is_ipv6(addr), F.lit(6))
        .cast("int")
    )


def is_private(addr: Column) -> Column:
    """Text-prefix test for 10., 192.168. and 172.16. to 172.31.

    Loopback, link-local, 100.64/10 and IPv6 private ranges are not private
    here; ``10.junk`` is."""
    return F.coalesce(addr.rlike(PRIVATE_PREFIX_PATTERN), F.lit(False))


def _hex_pad(value: Column, width: int) -> Column:
    return F.lower(F.lpad(F.hex(value), width, "0"))


def _ipv4_key_unchecked(addr: Column) -> Column:
    parts = F.split(addr, r"\.")
    return F.concat(*[_hex_pad(parts.getItem(i).try_cast("int"), 2) for i in range(4)])


def with_ip_key(df: DataFrame, addr_col: str, key_col: str, family_col: str | None = None) -> DataFrame:
    """Add the fixed-width hex key of ``addr_col`` (null when invalid).

    The IPv6 expansion is staged through temporary columns so that each step
    is computed once per row rather than repeated inside one deep expression.
    """
    addr = F.col(addr_col)
    t = f"__{key_col}"
    s, tail, s2, left, right, full = (f"{t}_{n}" for n in ("s", "tail", "s2", "l", "r", "full"))
    out = df.withColumn(s, F.when(is_ipv6(addr), F.lower(addr)))
    out = out.withColumn(tail, F.substring_index(F.col(s), ":", -1))
    tail_parts = F.split(F.col(tail), r"\.")
    hi = tail_parts.getItem(0).try_cast("int") * 256 + tail_parts.getItem(1).try_cast("int")
    lo = tail_parts.getItem(2).try_cast("int") * 256 + tail_parts.getItem(3).try_cast("int")
    out = out.withColumn(
        s2,
        F.when(
            F.col(tail).contains("."),
            F.concat(
                F.substring(F.col(s), F.lit(1), F.length(F.col(s)) - F.length(F.col(tail))),
                _hex_pad(hi, 4),
                F.lit(":"),
                _hex_pad(lo, 4),
            ),
        ).otherwise(F.col(s)),
    )
    out = out.withColumn(left, F.substring_index(F.col(s2), "::", 1)).withColumn(
        right, F.substring_index(F.col(s2), "::", -1)
    )

    def groups(part: Column) -> Column:
        return F.when(part == "", F.lit(0)).otherwise(
            F.length(part) - F.length(F.regexp_replace(part, ":", "")) + 1
        )

    missing = F.lit(8) - groups(F.col(left)) - groups(F.col(right))
    filled = F.concat_ws(
        ":",
        F.when(F.col(left) != "", F.col(left)),
        F.concat_ws(":", F.array_repeat(F.lit("0"), missing)),
        F.when(F.col(right) != "", F.col(right)),
    )
    out = out.withColumn(full, F.when(F.col(s2).contains("::"), filled).otherwise(F.col(s2)))
    # Left-pad every group to four digits: prefix each with 000, keep the last 4.
    padded = F.regexp_replace(F.concat(F.lit(":"), F.col(full)), ":", ":000")
    key6 = F.regexp_replace(padded, ":0*([0-9a-f]{4})", "$1")
    out = out.withColumn(key_col, F.when(is_ipv4(addr), _ipv4_key_unchecked(addr)).otherwise(key6))
    if family_col:
        out = out.withColumn(family_col, ip_family(addr))
    return out.drop(s, tail, s2, left, right, full)


