"""Spool files on disk, and flow tables that several runs and streams share."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from flowtide.functions.jsonv import END_MARK
from flowtide.operators.validate import validate_flow_lines
from flowtide.sources.spool import read_flow_json, read_spool_text
from flowtide.sources.tables import read_table


@pytest.fixture(scope="module")
def good(spark, sf001):
    lines = read_table(spark, sf001, "flow_lines")
    valid = validate_flow_lines(lines).where("reason is null").select("path", "line_no")
    return [r.line for r in lines.join(valid, ["path", "line_no"]).orderBy("path", "line_no").limit(60).collect()]


def test_lines_keep_numbers_and_blanks(spark, tmp_path):
    (tmp_path / "a.json").write_text("a\nb\n\n")
    (tmp_path / "b.json").write_text("\nx\ry\n" + "z" * 100 + "\nlast")
    found = sorted((r.path[-6:], r.line_no, r.line) for r in read_flow_json(spark, f"{tmp_path}/*.json").collect())
    assert found == [
        ("a.json", 1, "a"), ("a.json", 2, "b"), ("a.json", 3, ""),
        ("b.json", 1, ""), ("b.json", 2, "x\ry"), ("b.json", 3, "z" * 100), ("b.json", 4, "last"),
    ]


def test_sensor_names_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([("0012", "flow.1.json", "one"), ("a b", "flow.2.json", "two")], "sid string, file string, value string")
    rows.write.partitionBy("sid", "file").text(f"{tmp_path}/spool")
    paths = {r.path for r in read_spool_text(spark, f"{tmp_path}/spool").collect()}
    assert paths == {f"{tmp_path}/spool/0012/flow.1.json", f"{tmp_path}/spool/a b/flow.2.json"}


def test_later_files_are_not_opened(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"{i}.json").write_text(f"{i}\n")
        os.utime(tmp_path / f"{i}.json", (1000 + i, 1000 + i))
    lines = read_flow_json(spark, str(tmp_path), until=1_001_000)
    assert sorted(r.line for r in lines.collect()) == ["0", "1"]


@pytest.mark.parametrize("tail", ["]", "] junk", ",1", " x", ',"a"]', f',"{END_MARK}"', f',"{END_MARK}",null'])
def test_text_after_the_object_is_invalid(spark, good, tail):
    table = spark.createDataFrame([("/spool/1/f.json", 1, good[0]), ("/spool/1/f.json", 2, good[0] + tail)], "path string, line_no long, line string")
    assert {r.line_no: r.reason is None for r in validate_flow_lines(table).collect()} == {1: True, 2: False}


def test_time_with_a_newline_is_invalid(spark, good):
    # corrupted on purpose: the start time gets a newline at its end
    spoilt = spark.createDataFrame([(good[0],)], "line string").select(
        F.regexp_replace("line", r'("flowStartMilliseconds"\s*:\s*"[^"]*)"', r'$1\\n"').alias("line")
    ).first().line
    table = spark.createDataFrame([("/spool/1/f.json", 1, spoilt)], "path string, line_no long, line string")
    assert validate_flow_lines(table).first().reason is not None
