"""Text sources and sinks: page dumps, rank states and rankings."""

import os

import pytest
from pyspark.sql import functions as F

from surfrank.sources.dump import read_page_dump
from surfrank.sources.state import read_rank_state, read_rank_state_files, replace_state_folder, write_rank_state


def test_page_dump_custom_separator(spark, scratch):
    path = os.path.join(scratch, "dump.xml")
    with open(path, "w") as f:
        f.write("<page><title>A</title>\n<text>[[B]]</text></page><page><title>B</title><text>[[A]]</text></page>")
    per_line = read_page_dump(spark, path).count()
    per_page = read_page_dump(spark, path, line_sep="</page>").filter(F.col("value") != "").count()
    assert per_line == 2 and per_page == 2


def test_state_round_trip_is_exact(spark, scratch):
    rows = [
        ("A", 0.15000000000000002, 1.0e-5, ["B", "1984", "pr=0.15", "B"]),
        ("B", 1.2345678901234567, 0.1, []),
        ("1984", 3.0, 2.0, ["A"]),
    ]
    df = spark.createDataFrame(rows, "page string, rank double, prev_rank double, outlinks array<string>")
    out = os.path.join(scratch, "state")
    write_rank_state(df, out)
    back = {r.page: (r.rank, r.prev_rank, list(r.outlinks)) for r in read_rank_state_files(spark, out).collect()}
    assert back == {p: (r, q, o) for p, r, q, o in rows}


def test_state_reader_tolerates_tabs_and_skips_malformed(spark):
    # Saved state lines, made up for the test: trailing tab, empty field,
    # repeated line, conflicting page, non-numeric rank, short line.
    lines = [
        (1, 1, 5, "A\t0.5\t0.4\tB\t\tC\t"),
        (2, 1, 5, "A\t0.5\t0.4\tB\t\tC\t"),
        (3, 1, 5, "A\t0.9\t0.4\tZ"),
        (4, 1, 5, "B\tNaN\t0.1"),
        (5, 1, 5, "C\t0.2"),
        (6, 1, 5, "D\t1e-3\t2E+1\t"),
    ]
    df = spark.createDataFrame(lines, "state_line_id long, run_id long, step int, value string")
    got = {r.page: (r.rank, r.prev_rank, list(r.outlinks)) for r in read_rank_state(df).collect()}
    assert got == {"A": (0.5, 0.4, ["B", "C"]), "D": (0.001, 20.0, [])}


def test_previous_state_stays_until_the_next_is_complete(spark, scratch):
    columns = "page string, rank double, prev_rank double, outlinks array<string>"
    first = spark.createDataFrame([("A", 0.15, 0.15, ["B"])], columns)
    replace_state_folder(spark, first, f"{scratch}/step1", None)
    # The second page's name is made up so that writing the state is cut off.
    cut_off = spark.createDataFrame([("A", 0.2, 0.15, ["B"]), ("tab\there", 0.2, 0.15, [])], columns)
    with pytest.raises(Exception):
        replace_state_folder(spark, cut_off, f"{scratch}/step2", f"{scratch}/step1")
    assert not os.path.exists(f"{scratch}/step2") and read_rank_state_files(spark, f"{scratch}/step1").count() == 1
    replace_state_folder(spark, first, f"{scratch}/step3", f"{scratch}/step1")
    assert not os.path.exists(f"{scratch}/step1") and read_rank_state_files(spark, f"{scratch}/step3").count() == 1
