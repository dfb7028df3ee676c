"""Sources and sinks through files: CSV exports, topic messages and column helpers."""

import os
import tempfile

from pyspark.sql import functions as F

from clickflow.functions.columns import format_epoch_millis, json_encode, json_field
from clickflow.sources.csv_lines import csv_scan


def test_csv_scan_reads_quoted_fields_as_utc(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("category,product,userId,eventTime,eventType\n")
        f.write('kitchen,"Mug, ""large""",u-1,2025-05-06 09:14:07,view\n')
        f.write("kitchen,Pan,u-2,2025-05-06 10:30:00,like\n")
    rows = {r.userId: r for r in csv_scan(spark, folder).select(
        "*", F.unix_seconds("eventTime").alias("e")).collect()}
    assert rows["u-1"].product == 'Mug, "large"'
    assert rows["u-1"].e == 1746522847
    assert rows["u-2"].eventType == "like"


def test_column_helpers(spark):
    df = spark.createDataFrame([(1746522847123, '{"a": {"b": 7}}')], "ms long, j string")
    row = df.select(format_epoch_millis("ms").alias("t"), json_field("j", "$.a.b").alias("b"),
                    json_encode("ms").alias("e")).first()
    assert row.t == "2025-05-06 09:14:07"
    assert row.b == "7"
    assert row.e == '{"ms":1746522847123}'


def test_publisher_sees_every_file_in_line_order(spark):
    from clickflow.sources.text_files import text_file_lines
    from clickflow.streaming.runners import lines_to_topic_stream
    folder = tempfile.mkdtemp(prefix="feed-order-")
    source = os.path.join(folder, "in")
    os.makedirs(source)
    # Made-up feed files of several parts each, blank lines included.
    files = {f"feed-{n}.txt": [f"{n} line {i}" if i % 9 else "" for i in range(3000 + n)] for n in range(3)}
    for name, lines in files.items():
        with open(os.path.join(source, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    parts = []

    def publish(batch, batch_id):
        parts.extend(batch.select("file", "line_no", "value").rdd.glom().collect())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines_to_topic_stream(text_file_lines(spark, source), folder, os.path.join(folder, "checkpoint"), publish).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    seen = {}
    for part in parts:
        for name in {os.path.basename(r.file) for r in part}:
            assert name not in seen
            seen[name] = [(r.line_no, bytes(r.value).decode()) for r in part if os.path.basename(r.file) == name]
    assert seen == {name: list(enumerate(lines, 1)) for name, lines in files.items()}
