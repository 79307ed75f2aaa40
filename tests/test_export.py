"""Import of made-up XML exports whose pages span lines, at several split sizes."""

import os
import re

import pytest

from surfrank.sources.export import import_export

TEXTS = {
    "a.xml": "<mediawiki>\n<page>\n<title>A</title>\r\n[[B]]\n</page>junk</page>\n<page>x<page>\n<title>B</title> é\n</page><page></page>\n<page>open",
    "b.xml": "<PAGE>no</PAGE><page>\nends with the file</page>",
    "c.xml": "".join(f"<page>\n<title>T{i}</title>\n<text>{'<' * (i % 9)}{'w ' * i}</text>\n</page>\n" for i in range(60)) + "</mediawiki>\n",
    "d.xml": "no page at all\n",
}


def plainly(text):
    pages = re.findall(r"<page>(?:(?!<page>).)*?</page>", text, re.S)
    return [re.sub("[\r\n]", " ", p) for p in pages], text.count("<page>") - len(pages)


@pytest.mark.parametrize("split_bytes", [40, 1000, 1 << 20])
def test_import_does_not_depend_on_splits(spark, scratch, split_bytes):
    for name, text in TEXTS.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes * 10))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", str(max(1, 4000 // split_bytes)))
        got = import_export(spark, f"{scratch}/*.xml", f"{scratch}/out")
        rows = got.pages.collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {name: plainly(text) for name, text in TEXTS.items()}
    for name, (pages, _) in expected.items():
        assert sorted(r.value for r in rows if r.source_file.endswith(name)) == sorted(pages)
    assert len(rows) == sum(len(p) for p, _ in expected.values())
    assert got.never_closed == sum(n for _, n in expected.values())


def test_import_of_a_file_with_a_long_path(spark, scratch):
    folder = f"{scratch}/{'a' * 150}/{'b' * 150}"
    os.makedirs(folder)
    with open(f"{folder}/wiki.xml", "w") as f:
        f.write("<page>\n<title>A</title>\n</page>\n")
    got = import_export(spark, folder, f"{scratch}/out").pages.collect()
    assert [(r.source_file.endswith(f"{folder}/wiki.xml"), r.value) for r in got] == [(True, "<page> <title>A</title> </page>")]
