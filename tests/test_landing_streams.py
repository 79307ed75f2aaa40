"""Streams that judge and count dump lines as they land, over made-up lines in two loads."""

from datetime import datetime

from surfrank.streaming.jobs import stream_revisions_per_hour_query, stream_validate_page_dump_query


def land(spark, tables, rows):
    lines = [(i, datetime(2025, 3, day), value) for i, day, value in rows]
    frame = spark.createDataFrame(lines, "line_id long, loaded_at timestamp, value string")
    frame.write.mode("append").parquet(f"{tables}/dump_lines.parquet")


def revised(title, time):
    return f"<page><title>{title}</title><timestamp>{time}</timestamp><text>[[X]] [[Y]]</text></page>"


def test_hours_add_up_over_loads(spark, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/hours"
    first = [(1, 2, revised("A", "2025-03-01T10:05:00Z")), (2, 2, revised("A", "2025-03-01T10:59:59Z")), (3, 2, "<page>no title</page>")]
    land(spark, tables, [*first, (4, 2, revised("B", "not a time"))])
    assert [tuple(r)[1:] for r in stream_revisions_per_hour_query(spark, tables, folder).collect()] == [(2, 0, 1)]
    # Exactly a week after the revision is on time, a day later is not.
    land(spark, tables, [(5, 9, revised("A", "2025-03-01T10:30:00Z")), (6, 8, revised("C", "2025-03-01T00:00:00Z")), (7, 8, revised("B", "2025-03-01T10:00:00Z"))])
    got = {r.window_start.hour: tuple(r)[1:] for r in stream_revisions_per_hour_query(spark, tables, folder).collect()}
    assert got == {10: (3, 1, 2), 0: (1, 0, 1)}
    assert [r.line_id for r in spark.read.parquet(f"{folder}/late").collect()] == [5]


def test_lines_are_judged_once_and_rejects_set_aside(spark, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/judged"
    land(spark, tables, [(1, 2, revised("A", "")), (2, 2, "<page>[[X]]</page>")])
    stream_validate_page_dump_query(spark, tables, folder)
    land(spark, tables, [(3, 3, "<page><title></title>[[X]]</page>"), (4, 3, revised("tab\tname", ""))])
    got = {r.line_id: (r.status, r.unsafe_title, r.link_count) for r in stream_validate_page_dump_query(spark, tables, folder).collect()}
    assert {i: s for i, (s, *_) in got.items()} == {1: "ok", 2: "no_title", 3: "empty_title", 4: "ok"}
    assert got[1] == ("ok", False, 2) and got[4] == ("ok", True, 2) and got[2][2] == got[3][2] == 0
    assert sorted(r.line_id for r in spark.read.parquet(f"{folder}/quarantine").collect()) == [2, 3]
    assert sorted(r.line_id for r in spark.read.parquet(f"{folder}/clean").collect()) == [1, 4]
