"""Longest-prefix lookups of flow endpoints against ASN and country blocks.

A plain range join (``key BETWEEN lo AND hi``) plans as a nested loop. Instead
every block is copied into each fixed-width address bucket it covers (family
plus the top 16 bits of IPv4 or 24 bits of IPv6), and the blocks of one bucket
are grouped into one row holding an array of ranges sorted longest prefix
first. A flow then makes one equi-join per endpoint on its bucket and takes the
first range that contains its key. The join cannot multiply rows, needs no
aggregation afterwards, and works unchanged on a stream (stream-static join).
The few blocks that would fill thousands of buckets stay out of them and are
compared with every address that no bucket has a block for.

The lookup is broadcast only when its size in bytes is under a checked bound;
otherwise the equi-join on the bucket is left to a shuffle join.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.functions.ip import is_private, with_ip_key

# Bucket widths in hex digits (4 bits each): 16 bits of IPv4, 24 bits of IPv6.
V4_BUCKET_DIGITS = 4
V6_BUCKET_DIGITS = 6
# Shorter prefixes than these go to no bucket; there are at most 2^8 and 2^12 such networks.
V4_SHORTEST = 8
V6_SHORTEST = 12
# Broadcast the bucketed lookup only below this size.
MAX_BROADCAST_BYTES = 128 << 20

ENTRY = "struct<neg_len: int, network: string, lo: string, hi: string, asn: bigint, value: string>"


class GeoLookup(NamedTuple):
    """Ranges by bucket (``bucket``, ``asn_ranges``, ``cc_ranges``) and the widest ones as constants."""

    buckets: DataFrame
    wide_asn: Column
    wide_country: Column


def _bits(key: Column, family: Column) -> Column:
    """Hex key to its bit string: 32 characters for IPv4, 128 for IPv6."""
    chunks = [
        F.lpad(F.conv(F.substring(key, 1 + 8 * i, 8), 16, 2), 32, "0") for i in range(4)
    ]
    return F.when(family == 4, chunks[0]).when(family == 6, F.concat(*chunks))


def _hex_of_bits(bits: Column, family: Column) -> Column:
    chunks = [
        F.lpad(F.lower(F.conv(F.substring(bits, 1 + 32 * i, 32), 2, 16)), 8, "0")
        for i in range(4)
    ]
    return F.when(family == 4, chunks[0]).when(family == 6, F.concat(*chunks))


def with_network_range(df: DataFrame, network_col: str = "network") -> DataFrame:
    """Add family, prefix_len, first_key and last_key of a CIDR text column;
    all null when the text does not parse. Host bits are masked."""
    text = F.lower(F.trim(F.col(network_col)))
    out = df.withColumn("__net", text).withColumn("__addr", F.substring_index("__net", "/", 1))
    plen_text = F.substring_index("__net", "/", -1)
    out = out.withColumn(
        "__plen",
        F.when(
            F.col("__net").rlike(r"^[^/]*/(?:0|[1-9][0-9]{0,2})\z"),
            plen_text.try_cast("int"),
        ),
    )
    out = with_ip_key(out, "__addr", "__key", "__fam")
    fam, plen = F.col("__fam"), F.col("__plen")
    width = F.when(fam == 4, F.lit(32)).when(fam == 6, F.lit(128))
    out = out.withColumn("__ok", fam.isNotNull() & plen.isNotNull() & (plen <= width))
    out = out.withColumn("__head", F.substring(_bits(F.col("__key"), fam), F.lit(1), plen))
    first = _hex_of_bits(F.concat("__head", F.repeat(F.lit("0"), width - plen)), fam)
    last = _hex_of_bits(F.concat("__head", F.repeat(F.lit("1"), width - plen)), fam)
    ok = F.col("__ok")
    out = (
        out.withColumn("family", F.when(ok, fam))
        .withColumn("prefix_len", F.when(ok, plen))
        .withColumn("first_key", F.when(ok, first))
        .withColumn("last_key", F.when(ok, last))
    )
    return out.drop("__net", "__addr", "__plen", "__key", "__fam", "__ok", "__head")


def geo_block_ranges(asn_blocks: DataFrame | None, country_blocks: DataFrame | None) -> DataFrame:
    """Both block tables as address ranges, one row per block.

    Columns: source ('asn' or 'country'), network, family, prefix_len,
    first_key, last_key, asn (null for country rows), value (lower-cased
    organisation or country code; empty when null)."""
    parts = []
    if asn_blocks is not None:
        parts.append(
            asn_blocks.select(
                F.lit("asn").alias("source"),
                "network",
                F.coalesce(F.col("autonomous_system_number"), F.lit(0)).cast("long").alias("asn"),
                F.coalesce(F.lower("autonomous_system_organization"), F.lit("")).alias("value"),
            )
        )
    if country_blocks is not None:
        parts.append(
            country_blocks.select(
                F.lit("country").alias("source"),
                "network",
                F.lit(None).cast("long").alias("asn"),
                F.coalesce(F.lower("iso_code"), F.lit("")).alias("value"),
            )
        )
    if not parts:
        raise ValueError("no block table given")
    blocks = parts[0]
    for p in parts[1:]:
        blocks = blocks.unionByName(p)
    return with_network_range(blocks).select(
        "source", "network", "family", "prefix_len", "first_key", "last_key", "asn", "value"
    )


def _bucket_digits(family: Column) -> Column:
    return F.when(family == 4, F.lit(V4_BUCKET_DIGITS)).otherwise(F.lit(V6_BUCKET_DIGITS))


def bucket_of(key: Column, family: Column) -> Column:
    """Lookup bucket of an address key: family plus its leading digits."""
    return F.concat(family.cast("string"), F.lit(":"), F.substring(key, F.lit(1), _bucket_digits(family)))


def build_lookup(ranges: DataFrame) -> GeoLookup:
    """Lookup with every block in all buckets it covers, longest prefix first
    (ties by network text); any block in a bucket is longer than the wide ones."""
    valid = ranges.where(F.col("family").isNotNull())
    shortest = F.when(F.col("family") == 4, V4_SHORTEST).otherwise(V6_SHORTEST)
    entry = F.struct(
        (-F.col("prefix_len")).alias("neg_len"),
        F.col("network").alias("network"),
        F.col("first_key").alias("lo"),
        F.col("last_key").alias("hi"),
        F.col("asn").alias("asn"),
        F.col("value").alias("value"),
    )
    wide = valid.where(F.col("prefix_len") < shortest).groupBy("source").agg(F.sort_array(F.collect_set(entry)).alias("ranges"))
    found = {r["source"]: [e.asDict() for e in r["ranges"]] for r in wide.collect()}
    constant = {k: F.from_json(F.lit(json.dumps(found.get(k, []))), f"array<{ENTRY}>") for k in ("asn", "country")}
    digits = _bucket_digits(F.col("family"))
    number = lambda key: F.conv(F.substring(key, F.lit(1), digits), 16, 10).cast("long")
    placed = valid.where(F.col("prefix_len") >= shortest).select(
        "family", "source", entry.alias("entry"), digits.alias("digits"), F.explode(F.sequence(number("first_key"), number("last_key"))).alias("at")
    )
    bucket = F.concat(F.col("family").cast("string"), F.lit(":"), F.lpad(F.lower(F.hex("at")), F.col("digits"), F.lit("0")))
    of = lambda source: F.sort_array(F.collect_list(F.when(F.col("source") == source, F.col("entry"))))
    buckets = placed.groupBy(bucket.alias("bucket")).agg(of("asn").alias("asn_ranges"), of("country").alias("cc_ranges"))
    return GeoLookup(sized_for_join(buckets), constant["asn"], constant["country"])


def sized_for_join(buckets: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialise the buckets once (every endpoint join reads them) and mark
    them for broadcast when they are small enough; otherwise they are left to
    a shuffle join on the bucket."""
    kept = buckets.persist(StorageLevel.MEMORY_AND_DISK)
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(kept) if size <= max_bytes else kept


def _first_containing(ranges: Column, key: Column) -> Column:
    return F.get(F.filter(ranges, lambda r: (r["lo"] <= key) & (key <= r["hi"])), 0)


def with_lookup_key(df: DataFrame, addr_col: str, key_col: str, bucket_col: str) -> DataFrame:
    """Add the lookup key and bucket of an endpoint; both null (no lookup) for
    private or invalid address text."""
    out = with_ip_key(df, addr_col, "__k", "__f")
    out = out.withColumn(key_col, F.when(~is_private(F.col(addr_col)), F.col("__k")))
    out = out.withColumn(
        bucket_col, F.when(F.col(key_col).isNotNull(), bucket_of(F.col(key_col), F.col("__f")))
    )
    return out.drop("__k", "__f")


ENDPOINTS = (("saddr", "s"), ("daddr", "d"))


def with_lookup_keys(flows: DataFrame, endpoints: tuple[tuple[str, str], ...] = ENDPOINTS) -> DataFrame:
    """The first half of ``enrich_endpoints``: the lookup key and bucket of every endpoint, without a join."""
    for addr_col, p in endpoints:
        flows = with_lookup_key(flows, addr_col, f"_{p}key", f"_{p}bucket")
    return flows


def endpoint_join(
    lookup: GeoLookup | None,
    endpoints: tuple[tuple[str, str], ...] = ENDPOINTS,
    with_asn: bool = True,
    with_country: bool = True,
) -> Callable[[DataFrame], DataFrame]:
    """The second half of ``enrich_endpoints``, for flows that have their lookup keys.

    Its expressions are built once, however many micro-batches it is then called for."""
    wanted = with_asn or with_country
    sides, hits, fields = [], {}, {}
    for _, p in endpoints:
        k = F.col(f"_{p}key")

        def hit(ranges: str, wide: Column) -> Column:
            return F.coalesce(_first_containing(F.col(f"_{p}{ranges}"), k), _first_containing(wide, k))

        fields |= {f"{p}asn": F.lit(0).cast("long"), f"{p}asnorg": F.lit(""), f"{p}country": F.lit("")}
        if with_asn:
            hits[f"_{p}asn_hit"] = hit("asn_ranges", lookup.wide_asn)
            fields[f"{p}asn"] = F.coalesce(F.col(f"_{p}asn_hit.asn"), F.lit(0)).cast("long")
            fields[f"{p}asnorg"] = F.coalesce(F.col(f"_{p}asn_hit.value"), F.lit(""))
        if with_country:
            fields[f"{p}country"] = F.coalesce(hit("cc_ranges", lookup.wide_country)["value"], F.lit(""))
        if wanted:
            names = {"bucket": f"_{p}bucket", "asn_ranges": f"_{p}asn_ranges", "cc_ranges": f"_{p}cc_ranges"}
            sides.append((f"_{p}bucket", lookup.buckets.select(*[F.col(c).alias(name) for c, name in names.items()])))
    helpers = [f"_{p}{c}" for _, p in endpoints for c in ("bucket", "key", "asn_hit", "asn_ranges", "cc_ranges")]

    def join(flows: DataFrame) -> DataFrame:
        for bucket, side in sides:
            flows = flows.join(side, bucket, "left")
        return (flows.withColumns(hits) if hits else flows).withColumns(fields).drop(*helpers)

    return join


def enrich_endpoints(
    flows: DataFrame,
    lookup: GeoLookup | None,
    endpoints: tuple[tuple[str, str], ...] = ENDPOINTS,
    with_asn: bool = True,
    with_country: bool = True,
) -> DataFrame:
    """Left-join every endpoint to the lookup and add ``<p>asn``,
    ``<p>asnorg`` and ``<p>country``. Skipped or unmatched endpoints get 0 and
    empty text; a lookup that is not wanted (no such block table) gives the
    defaults without a join. The row count never changes."""
    keyed = with_lookup_keys(flows, endpoints) if with_asn or with_country else flows
    return endpoint_join(lookup, endpoints, with_asn, with_country)(keyed)


def lookup_from_tables(asn_blocks: DataFrame | None, country_blocks: DataFrame | None) -> GeoLookup | None:
    """Lookup from whichever block tables are present, None without any."""
    if asn_blocks is None and country_blocks is None:
        return None
    return build_lookup(geo_block_ranges(asn_blocks, country_blocks))
