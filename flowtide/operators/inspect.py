"""Payload classification and field extraction by an ordered rule list.

Rules are configuration: a small ordered table of label rules, each with a Java
regular expression and optional extractors. They are read once and compiled
into one ``CASE`` chain (classification) and one ``CASE`` per winning rule
(extraction), so matching runs in the JVM over every flow with no Python per
row. Payload bytes are decoded as ISO-8859-1, one character per byte.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.functions.rows import keep_where
from flowtide.functions.timefmt import floor_to

# Byte limits of extracted values, per value and per flow record.
PER_FIELD_LIMIT = 200
PER_RECORD_LIMIT = 1000
MAX_LIMIT = 65535


@dataclass(frozen=True)
class Extractor:
    element: str
    pattern: str
    active: bool


@dataclass(frozen=True)
class Rule:
    label: int
    position: int
    kind: str
    pattern: str | None
    ports: tuple[int, ...]
    protocol: int | None
    active: bool
    extractors: tuple[Extractor, ...] = field(default_factory=tuple)

    @property
    def usable(self) -> bool:
        return self.active and self.pattern is not None and self.kind in ("regex", "signature")


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Read the rule table (a few dozen rows of configuration) in position order."""
    rules = []
    for r in rules_df.orderBy("position").collect():
        exts = tuple(
            Extractor(e["element"], e["pattern"], bool(e["active"])) for e in (r["extractors"] or [])
        )
        rules.append(
            Rule(
                int(r["label"]),
                int(r["position"]),
                r["kind"],
                r["pattern"],
                tuple(int(p) for p in (r["ports"] or []) if p is not None),
                None if r["protocol"] is None else int(r["protocol"]),
                bool(r["active"]),
                exts,
            )
        )
    return rules


def payload_text(col: str) -> Column:
    """Payload bytes as text, one ISO-8859-1 character per byte."""
    return F.decode(F.col(col), "ISO-8859-1")


def with_payload_text(flows: DataFrame) -> DataFrame:
    return flows.withColumn("_fwd", payload_text("payload")).withColumn(
        "_rev", payload_text("reverse_payload")
    )


def _hinted(rule: Rule, port: Column) -> Column:
    return F.coalesce(port.isin([rule.label, *rule.ports]), F.lit(False))


def _proto_ok(rule: Rule) -> Column:
    return F.lit(True) if rule.protocol is None else (F.col("proto") == rule.protocol)


def classify(flows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``label``, ``direction`` and the winning rule's ``rule_position``.

    Order: signature rules; rules hinted by the source port; rules hinted by
    the destination port; then all regex rules; each in position order, the
    forward payload before the reverse one. Only TCP and UDP flows match.

    Each rule's pattern is matched once per side into a boolean column; the
    ordering then runs over those booleans, so no regex is evaluated twice."""
    usable = [r for r in rules if r.usable]
    signature = [r for r in usable if r.kind == "signature"]
    regex = [r for r in usable if r.kind == "regex"]
    tcp_udp = F.col("proto").isin(6, 17)
    out = with_payload_text(flows)
    matches = []
    for r in usable:
        for side, tag in (("_fwd", "f"), ("_rev", "r")):
            hit = tcp_udp & _proto_ok(r) & F.coalesce(F.col(side).rlike(r.pattern), F.lit(False))
            matches.append(F.coalesce(hit, F.lit(False)).alias(f"_m{tag}{r.position}"))
    out = out.select("*", *matches)
    winner = None

    def add(cond: Column | None, rule: Rule) -> None:
        nonlocal winner
        for tag, name in (("f", "forward"), ("r", "reverse")):
            test = F.col(f"_m{tag}{rule.position}")
            if cond is not None:
                test = cond & test
            value = F.struct(F.lit(rule.position).alias("position"), F.lit(name).alias("direction"))
            winner = F.when(test, value) if winner is None else winner.when(test, value)

    for r in signature:
        add(None, r)
    for port in (F.col("sport"), F.col("dport")):
        for r in regex:
            add(_hinted(r, port), r)
    for r in regex:
        add(None, r)
    if winner is None:
        winner = F.lit(None).cast("struct<position:int,direction:string>")
    out = out.withColumn("_win", winner).drop(*[f"_m{t}{r.position}" for r in usable for t in "fr"])
    label_of = F.lit(0)
    for r in usable:
        label_of = F.when(F.col("_win.position") == r.position, F.lit(r.label)).otherwise(label_of)
    return out.select(
        "*",
        label_of.cast("int").alias("label"),
        F.col("_win.direction").alias("direction"),
        F.col("_win.position").alias("rule_position"),
    ).drop("_win")


def _tagged(extractor: int, direction: str):
    def build(v: Column) -> Column:
        return F.struct(
            F.lit(extractor).alias("extractor"), F.lit(direction).alias("direction"), v.alias("value")
        )

    return build


def _items_of_rule(rule: Rule) -> Column:
    """Array of (element, items) for one rule; items in extractor order,
    forward before reverse, then match position."""
    by_element: dict[str, list[Column]] = {}
    for i, ex in enumerate(rule.extractors):
        if not ex.active:
            continue
        for side, name in (("_fwd", "forward"), ("_rev", "reverse")):
            values = F.coalesce(
                F.regexp_extract_all(F.col(side), F.lit(ex.pattern), 1), F.array().cast("array<string>")
            )
            items = F.transform(values, _tagged(i, name))
            by_element.setdefault(ex.element, []).append(items)
    entries = [
        F.struct(F.lit(el).alias("element"), F.concat(*parts).alias("items"))
        for el, parts in by_element.items()
    ]
    return F.array(*entries) if entries else F.lit(None)


def extract(classified: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per extracted item of the winning rule's active extractors."""
    chain = None
    for r in rules:
        if not r.usable or not any(e.active for e in r.extractors):
            continue
        cond = F.col("rule_position") == r.position
        chain = F.when(cond, _items_of_rule(r)) if chain is None else chain.when(cond, _items_of_rule(r))
    elem_type = "array<struct<element:string,items:array<struct<extractor:int,direction:string,value:string>>>>"
    chain = F.lit(None).cast(elem_type) if chain is None else chain
    per_element = keep_where(classified, F.col("label") != 0).select(
        "flow_id", "label", "sid", "ts", F.explode(chain).alias("e")
    )
    items = per_element.select(
        "flow_id", "label", "sid", "ts", F.col("e.element").alias("element"),
        F.posexplode("e.items").alias("seq", "it"),
    )
    return items.select(
        "flow_id",
        "label",
        "element",
        F.col("seq").cast("int").alias("seq"),
        F.col("it.extractor").alias("extractor"),
        F.col("it.direction").alias("direction"),
        F.col("it.value").alias("value"),
        "sid",
        "ts",
    )


def _limit(value: int, default: int) -> int:
    return default if value > MAX_LIMIT else value


def limit_fields(
    items: DataFrame, per_field: int = PER_FIELD_LIMIT, per_record: int = PER_RECORD_LIMIT
) -> DataFrame:
    """Cut each value to ``per_field`` bytes, then keep a flow's items in
    (extractor, seq) order while their total length stays within
    ``per_record``; the first item over budget and all later ones are dropped."""
    per_field = _limit(per_field, PER_FIELD_LIMIT)
    per_record = _limit(per_record, PER_RECORD_LIMIT)
    cut = items.withColumn("truncated", F.length("value") > per_field).withColumn(
        "value", F.substring("value", 1, per_field)
    )
    w = Window.partitionBy("flow_id").orderBy("extractor", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = cut.withColumn("_used", F.sum(F.length("value")).over(w))
    return running.where(F.col("_used") <= per_record).drop("_used")


def dpi_json_lines(kept: DataFrame) -> DataFrame:
    """One JSON line per flow: flow_id, sid, label and a map from element to
    its kept values in seq order, with the hourly file the line goes to."""
    per_element = kept.groupBy("flow_id", "sid", "label", "ts", "element").agg(
        F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("_v")
    )
    per_flow = per_element.groupBy("flow_id", "sid", "label", "ts").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("element"), F.col("_v.value")))
        ).alias("fields")
    )
    body = F.struct("flow_id", "sid", "label", "fields")
    return per_flow.select(
        "flow_id",
        floor_to(F.col("ts"), 3600).alias("file_hour"),
        F.to_json(body).alias("line"),
    )


def ssh_banners(flows: DataFrame) -> DataFrame:
    """Client and server SSH version lines of flows where either side starts
    with ``SSH-``."""
    t = with_payload_text(flows)

    def first_line(c: Column) -> Column:
        return F.regexp_extract(c, r"^([^\r\n]*)", 1)

    client = F.when(F.col("_fwd").startswith("SSH-"), first_line(F.col("_fwd")))
    server = F.when(F.col("_rev").startswith("SSH-"), first_line(F.col("_rev")))
    return t.where(client.isNotNull() | server.isNotNull()).select(
        "flow_id", "sid", client.alias("client_banner"), server.alias("server_banner")
    )


def text_commands(classified: DataFrame, labels=(110, 119, 194)) -> DataFrame:
    """Client command lines (CRLF-terminated, non-empty) of the given labels."""
    rows = keep_where(classified, F.col("label").isin(list(labels)) & F.col("_fwd").isNotNull())
    pieces = F.split(F.col("_fwd"), "\r\n")
    complete = F.slice(pieces, 1, F.size(pieces) - 1)
    lines = F.filter(complete, lambda x: x != "")
    ex = rows.select("flow_id", "label", F.posexplode(lines).alias("i", "line"))
    has_space = F.col("line").contains(" ")
    return ex.select(
        "flow_id",
        "label",
        (F.col("i") + 1).cast("int").alias("line_no"),
        F.upper(F.when(has_space, F.substring_index("line", " ", 1)).otherwise(F.col("line"))).alias("command"),
        F.when(
            has_space, F.expr("substring(line, instr(line, ' ') + 1)")
        ).otherwise(F.lit("")).alias("argument"),
    )


def smtp_messages(classified: DataFrame, label: int = 25) -> DataFrame:
    """Greeting, STARTTLS offer, senders, recipients, subjects and URLs."""
    rows = keep_where(classified, F.col("label") == label)
    empty = F.array().cast("array<string>")
    fwd_lines = F.coalesce(F.split(F.col("_fwd"), "\r\n"), empty)
    rev_lines = F.coalesce(F.split(F.col("_rev"), "\r\n"), empty)

    def captured(lines: Column, pattern: str) -> Column:
        matching = F.filter(lines, lambda x: x.rlike(pattern))
        return F.transform(matching, lambda x: F.regexp_extract(x, pattern, 1))

    greeting = F.get(F.filter(rev_lines, lambda x: x.startswith("220")), 0)
    starttls = F.exists(rev_lines, lambda x: F.upper(x).isin("250-STARTTLS", "250 STARTTLS"))
    tokens = F.coalesce(F.split(F.col("_fwd"), "[ \r\n<>]+"), empty)
    urls = F.filter(tokens, lambda x: x.rlike("^https?://"))
    return rows.select(
        "flow_id",
        greeting.alias("greeting"),
        starttls.alias("starttls"),
        captured(fwd_lines, r"(?i)^MAIL FROM: *<([^>]*)>").alias("mail_from"),
        captured(fwd_lines, r"(?i)^RCPT TO: *<([^>]*)>").alias("rcpt_to"),
        F.transform(
            F.filter(fwd_lines, lambda x: x.rlike("(?i)^Subject: ")), lambda x: F.substring(x, 10, 1 << 30)
        ).alias("subjects"),
        urls.alias("urls"),
    )


_MESSAGES = "array<struct<size: long, content: array<string>>>"
_SESSION = f"struct<messages: {_MESSAGES}, content: boolean, opened: boolean>"


def _read_mail_line(session: Column, line: Column) -> Column:
    """The session after one more client line; ``content`` while a message's text is sent,
    ``opened`` from MAIL FROM: to DATA."""
    messages, upper = session["messages"], F.upper(line)
    last = F.try_element_at(messages, F.lit(-1))
    before = F.try_element_at(last["content"], F.lit(-1))
    joined = F.concat(F.slice(last["content"], 1, F.size(last["content"]) - 1), F.array(F.concat(before, line)))
    # a folded header goes on in a line that begins with a space or tab
    text = F.when(line.rlike("^[ \t]") & (before != ""), joined).otherwise(F.concat(last["content"], F.array(line)))
    longer = F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(F.struct(last["size"].alias("size"), text.alias("content"))))
    size = F.regexp_extract(line, "(?i) SIZE=([0-9]+)", 1).try_cast("long")
    new = F.concat(messages, F.array(F.struct(size.alias("size"), F.array().cast("array<string>").alias("content"))))

    def state(messages: Column, content: Column, opened: Column) -> Column:
        return F.struct(messages.alias("messages"), content.alias("content"), opened.alias("opened")).cast(_SESSION)

    yes, no = F.lit(True), F.lit(False)
    return (
        F.when(session["content"] & (line == "."), state(messages, no, no))
        .when(session["content"], state(longer, yes, no))
        .when(upper.startswith("MAIL FROM:"), state(new, no, yes))
        .when(session["opened"] & (upper == "DATA"), state(messages, yes, no))
        .otherwise(session)
    )


def smtp_message_details(classified: DataFrame, exclude_headers: tuple[str, ...] = (), label: int = 25) -> DataFrame:
    """Per mail message of a flow: its declared size, attachment names and headers.

    ``exclude_headers`` are left out, whatever their case. A message without DATA has
    neither names nor headers; one whose text is cut off has those seen so far."""
    rows = keep_where(classified, (F.col("label") == label) & F.col("_fwd").isNotNull())
    pieces = F.split("_fwd", "\r\n")
    start = F.struct(F.array().cast(_MESSAGES).alias("messages"), F.lit(False).alias("content"), F.lit(False).alias("opened"))
    session = F.aggregate(F.slice(pieces, 1, F.size(pieces) - 1), start.cast(_SESSION), _read_mail_line)
    found = rows.select("flow_id", F.posexplode(session["messages"]).alias("i", "m")).select("flow_id", "i", "m.*")
    end = F.array_position("content", "")
    head = F.when(end > 0, F.slice("content", 1, (end - 1).cast("int"))).otherwise(F.col("content"))
    headers = F.transform(F.filter(head, lambda x: x.contains(":")), lambda x: F.struct(
        F.substring_index(x, ":", 1).alias("name"),
        F.regexp_replace(F.regexp_extract(x, "(?s)^[^:]*:(.*)", 1), r"^[ \t]+|[ \t]+\z", "").alias("value"),
    ))
    excluded = [name.lower() for name in exclude_headers]
    attached = F.filter("content", lambda x: x.rlike("(?is)^Content-Disposition:.*filename="))

    def name(line: Column) -> Column:
        rest = F.regexp_extract(line, "(?is)^.*?filename=(.*)", 1)
        quoted = '^"([^"]*)"'
        return F.when(rest.rlike(quoted), F.regexp_extract(rest, quoted, 1)).otherwise(F.regexp_extract(rest, "^[^ ;]*", 0))

    return found.select(
        "flow_id", (F.col("i") + 1).cast("int").alias("message"), "size", F.transform(attached, name).alias("filenames"),
        F.filter(headers, lambda h: ~F.lower(h["name"]).isin(excluded) if excluded else F.lit(True)).alias("headers"),
    )


def tftp_requests(flows: DataFrame) -> DataFrame:
    """TFTP read/write requests: opcode, file name and lower-cased mode."""
    pattern = r"^\x00([\x01\x02])([^\x00]+)\x00([^\x00]+)\x00"
    t = with_payload_text(flows).where((F.col("proto") == 17) & F.col("_fwd").rlike(pattern))
    op = F.regexp_extract("_fwd", pattern, 1)
    return t.select(
        "flow_id",
        "sid",
        F.when(op == "\x01", F.lit("read")).otherwise(F.lit("write")).alias("opcode"),
        F.regexp_extract("_fwd", pattern, 2).alias("filename"),
        F.lower(F.regexp_extract("_fwd", pattern, 3)).alias("mode"),
    )


def unexpected_port_services(classified: DataFrame, rules: list[Rule]) -> DataFrame:
    """Classified flows where neither port is the label or one of the
    winning rule's port hints."""
    hinted = F.lit(False)
    for r in rules:
        if not r.usable:
            continue
        ports = [r.label, *r.ports]
        on_rule = (F.col("rule_position") == r.position) & (
            F.coalesce(F.col("sport").isin(ports), F.lit(False))
            | F.coalesce(F.col("dport").isin(ports), F.lit(False))
        )
        hinted = hinted | on_rule
    return keep_where(classified, (F.col("label") != 0) & ~hinted).select(
        "flow_id", "sid", "proto", "sport", "dport", "label"
    )


# Label and the start of a line that is a response worth listing: the code, then its text.
RESPONSES = {
    25: r"(?s)^(220|[45][0-5][0-9](?=[ -]))(.*)",
    110: r"(?s)^(\+OK|-ERR)(.*)",
    119: r"(?s)^([1-5][0-489][0-9](?= ))(.*)",
}


def server_responses(classified: DataFrame) -> DataFrame:
    """What mail and news servers answered, line by line; SMTP only lists its greeting and errors."""
    rows = keep_where(classified, F.col("label").isin(list(RESPONSES)) & F.col("_rev").isNotNull())
    pieces = F.split("_rev", "\r\n")
    lines = rows.select("flow_id", "label", F.posexplode(F.slice(pieces, 1, F.size(pieces) - 1)).alias("i", "line"))

    def part(group: int) -> Column:
        out = F.lit("")
        for label, pattern in RESPONSES.items():
            out = F.when(F.col("label") == label, F.regexp_extract("line", pattern, group)).otherwise(out)
        return out

    found = lines.select("flow_id", (F.col("i") + 1).cast("int").alias("line_no"), "label", part(1).alias("code"), part(2).alias("text"))
    return found.where("code != ''").select(
        "flow_id", "line_no", "label", "code", F.regexp_replace("text", "^[ -]", "").alias("text"),
        F.col("code").rlike("^(-ERR|[45])").alias("is_error"),
    )
