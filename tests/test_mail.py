"""Mail messages in SMTP sessions against a plain-Python parser."""

import re

import pytest

from flowtide.operators.inspect import smtp_message_details
from flowtide.plans import inspect_jobs


def parse(text, exclude=()):
    messages, content, opened = [], False, False
    for line in text.split("\r\n")[:-1]:
        if content:
            lines = messages[-1][1]
            if line == ".":
                content = False
            elif line[:1] in (" ", "\t") and line and lines and lines[-1]:
                lines[-1] += line
            else:
                lines.append(line)
        elif line.upper().startswith("MAIL FROM:"):
            size = re.search(r" SIZE=(\d+)", line, re.I)
            messages.append((int(size[1]) if size else None, []))
            opened = True
        elif line.upper() == "DATA" and opened:
            content, opened = True, False
    out = []
    for i, (size, lines) in enumerate(messages, 1):
        names = []
        for line in lines:
            if line.lower().startswith("content-disposition:") and (at := line.lower().find("filename=")) >= 0:
                rest = line[at + 9 :]
                quoted = re.match('"([^"]*)"', rest)
                names.append(quoted[1] if quoted else re.match("[^ ;]*", rest)[0])
        head = lines[: lines.index("")] if "" in lines else lines
        pairs = [line.split(":", 1) for line in head if ":" in line]
        headers = [(n, v.strip(" \t")) for n, v in pairs if n.lower() not in exclude]
        out.append((i, size, names, headers))
    return out


def rows(found):
    out = {}
    for r in found.orderBy("flow_id", "message").collect():
        out.setdefault(r.flow_id, []).append((r.message, r.size, r.filenames, [tuple(h) for h in r.headers]))
    return out


def test_made_up_sessions(spark):
    # sessions invented for the test
    texts = [
        "EHLO x\r\nmail from:<a@b> size=120 BODY=8BITMIME\r\nRCPT TO:<c@d>\r\nData\r\nSubject: one\r\n two\r\n\tthree\r\nX-Empty:\r\n"
        "no colon\r\nTo: MAIL FROM: x \t\r\n\r\n folded?\r\n again\r\nContent-Disposition: attachment;\r\n filename=\"a b.txt\"; size=3\r\n"
        "content-disposition: inline; FILENAME=plain.bin; filename=\"later\"\r\nContent-Disposition: inline\r\n.\r\nDATA\r\nX: y\r\n"
        "MAIL FROM:<second@b>\r\nMAIL FROM:<third@b> SIZE=99999999999999999999999\r\nDATA\r\n",
        "MAIL FROM:<a@b>\r\nDATA\r\n lead: space\r\nlast: cut off", "DATA\r\nX: y\r\n.\r\n", "", None, "MAIL FROM:<x>",
        "MAIL FROM:<x>\r\nDATA\r\nContent-Disposition: a; filename=\"open\r\n\r\nContent-Disposition: a; filename=\r\n.\r\n",
    ]
    table = spark.createDataFrame([(i, 25, t) for i, t in enumerate(texts)] + [(99, 110, texts[0])], "flow_id long, label int, _fwd string")
    expected = {i: found for i, t in enumerate(texts) if (found := parse(t or ""))}
    expected[0][2] = (3, None, *expected[0][2][2:])  # larger than any size the column can hold
    assert rows(smtp_message_details(table)) == expected
    less = rows(smtp_message_details(table, exclude_headers=("SUBJECT", "x-empty")))
    assert less[0][0] == parse(texts[0], ("subject", "x-empty"))[0]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_messages_of_stored_flows(spark, request, which):
    folder = request.getfixturevalue(which)
    classified, _ = inspect_jobs.classified_flows(spark, folder)
    texts = {r.flow_id: r._fwd for r in classified.where("label = 25").select("flow_id", "_fwd").collect()}
    expected = {i: found for i, t in texts.items() if (found := parse(t or ""))}
    found = rows(inspect_jobs.smtp_message_details(spark, folder))
    assert found == expected and sum(len(m[3]) for ms in found.values() for m in ms) > 10
