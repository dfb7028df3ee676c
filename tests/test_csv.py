"""CSV export lines: quoting, skipped lines, rejects and UTC times."""

import datetime as dt

from clickflow.sources.csv_lines import accepted_events, parse_lines, rejected_lines

HEADER = "category,product,userId,eventTime,eventType"
LINES = [
    ("f1", 1, "\ufeff" + HEADER),
    ("f1", 2, 'kitchen,"Mug, large",u-1,2025-02-18 18:36:52,open details'),
    ("f1", 3, 'kitchen,"Say ""hi"" mug",u-1,2025-02-18 18:36:53,like\r'),
    ("f1", 4, ""),
    ("f1", 5, HEADER),
    ("f1", 6, "kitchen,Mug,u-1,,open details"),
    ("f1", 7, "kitchen,Mug,u-1,2025-02-30 10:00:00,open details"),
    ("f1", 8, "kitchen,Mug,u-1,2025-02-18 18:36:52"),
    ("f1", 9, "kitchen,Mug,u-1,2025-02-18 18:36:52,a,b"),
    ("f1", 10, '"kitchen","Mug ",u-1 ,2025-02-18 18:36:52,'),
    ("f1", 11, "kitchen,Mug,u-1,2025-2-18 18:36:52,x"),
    ("f2", 1, "kitchen,Mug,u-1,2025-02-18 18:36:52,open details"),
]


def parsed(spark):
    return parse_lines(spark.createDataFrame(LINES, "file string, line_no long, line string"))


def test_accepted_rows(spark):
    rows = {(r.file, r.line_no): r for r in accepted_events(parsed(spark)).collect()}
    assert set(rows) == {("f1", 2), ("f1", 3), ("f1", 6), ("f1", 10), ("f2", 1)}
    assert rows[("f1", 2)].product == "Mug, large"
    assert rows[("f1", 3)].product == 'Say "hi" mug' and rows[("f1", 3)].eventType == "like"
    assert rows[("f1", 6)].eventTime is None
    assert rows[("f1", 10)].product == "Mug " and rows[("f1", 10)].userId == "u-1 " and rows[("f1", 10)].eventType is None


def test_rejects_with_reasons(spark):
    rejects = {(r.file, r.line_no): r for r in rejected_lines(parsed(spark)).collect()}
    assert set(rejects) == {("f1", 7), ("f1", 8), ("f1", 9), ("f1", 11)}
    assert rejects[("f1", 9)].line == LINES[8][2]
    assert all(r.reason for r in rejects.values())


def test_time_is_read_as_utc_whatever_the_session_zone(spark):
    from pyspark.sql import functions as F
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = accepted_events(parsed(spark)).filter(F.col("line_no") == 2).select(
            F.unix_seconds("eventTime").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.e == int(dt.datetime(2025, 2, 18, 18, 36, 52, tzinfo=dt.timezone.utc).timestamp())


def test_quotes_count_from_the_left_and_may_be_many(spark):
    # Deliberately odd lines, made up for the test.
    time = "2025-02-18 18:36:52"
    many = '""' * 50_000
    lines = [f'cat,pot,u,{time},5" shelf', f'x"y,b,c,{time},e', f'a,"{many}",u,{time},e', f",,,{time},e\r\r", f'a,"b,c"d,u,{time},']
    rows = parse_lines(spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "file string, line_no long, line string"))
    got = {r.line_no: r for r in rows.collect()}
    assert got[0].reason is None and got[0].eventType == '5" shelf'
    assert got[1].reason == "expected 5 fields, found 1"
    assert got[2].reason is None and got[2].product == '"' * 50_000
    assert got[3].reason is None and got[3].category is None and got[3].eventType == "e\r"
    assert got[4].reason is None and got[4].product == '"b,c"d'


def test_report_has_one_row_for_every_category(spark, odd_dir):
    from clickflow.plans import exports
    rows = exports.session_report_batch(spark, odd_dir).collect()
    events = exports.clickstream_csv_ingest(spark, odd_dir)
    assert sorted(str(r.category) for r in rows) == sorted(str(r.category) for r in events.select("category").distinct().collect())
    missing = [r for r in rows if r.category is None]
    assert not missing or missing[0].leastTimeProducts


def test_clickstream_comes_back_from_csv_files(spark):
    import os
    import tempfile

    from clickflow.schemas import CLICK_EVENTS
    from clickflow.sources.csv_lines import csv_scan, write_csv
    # Deliberately odd texts, made up for the test.
    texts = ["", None, " ", " a ", "a,b", '"', '""', 'say "hi"', "two\nlines", "\n", '\n"\n', "end\r", "\r\n", "\\", '\\"', "\ufeffx", "é\u2028", HEADER, "\t"]
    times = [None, dt.datetime(2025, 3, 9, 2, 30, 5, 999999), dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2100, 1, 1)]
    rows = [(a, b, texts[(i + j) % 5], times[(i + j) % 4], texts[(i * j) % len(texts)]) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    rows += [(None,) * 5] * 3
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    df = spark.createDataFrame(rows, CLICK_EVENTS).repartition(3)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
        write_csv(df, path)
        got = accepted_events(csv_scan(spark, path, exchange=True)).drop("file", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    key = lambda r: tuple((v is not None, str(v)) for v in r)
    want = [(*r[:3], r[3] and r[3].replace(microsecond=0), r[4]) for r in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    files = [f for f in os.listdir(path) if f.startswith("part")]
    assert len(files) == 3 and all(open(os.path.join(path, f), encoding="utf-8").readline() == HEADER + "\n" for f in files)


def test_records_in_quotes_run_across_scanned_blocks(spark, monkeypatch):
    from clickflow.sources import text_files
    monkeypatch.setattr(text_files, "SCANNED", 3)
    # Lines made up for the test; some breaks lie between quotes.
    records = ["a", '"b\n\n\n\n\n\n\n\nb"', "c", '"d"', '"e\n""\ne"', "f", "g", "h", '"\n"', "i"]
    lines = "\n".join(records).split("\n")
    rows = [(f, 0, n, line) for f in ("x", "y") for n, line in enumerate(lines, 1)]
    numbered = spark.createDataFrame(rows, "file string, block long, line_no long, value string")
    got = text_files.quoted_records(numbered).orderBy("file", "line_no").collect()
    assert [r.value for r in got] == records * 2
