"""Message decoding on made-up messages, including junk and mistyped fields."""

from pyspark.sql import functions as F

from clickflow.functions.columns import epoch_window_start
from clickflow.functions.messages import decode_lenient, decode_rejects, decode_strict, with_decoded

GOOD = '{"unix_time": 1741000000, "category_id": 1003, "ip": "10.0.0.1", "type": "click"}'
# Made-up messages covering the shapes a topic may carry.
MESSAGES = [
    (1, GOOD),
    (2, GOOD + ","),
    (3, "  " + GOOD + " ,\n"),
    (4, '{"type": "view", "ip": "10.0.0.2", "category_id": 1, "unix_time": 5, "ua": "x"}'),
    (5, '{"unix_time": 1741000000, "ip": "10.0.0.1", "type": "click"}'),
    (6, '{"unix_time": "1741000000", "category_id": 1003, "ip": "10.0.0.1", "type": "click"}'),
    (7, '{"unix_time": 1741000000, "category_id": 1003, "ip": "10.0.0.1"'),
    (8, "[" + GOOD + "]"),
    (9, "12345"),
    (10, ""),
    (11, '"' + GOOD.replace('"', '\\"') + '"'),
    (12, '{"unix_time": 1.5, "category_id": 1, "ip": "a", "type": "click"}'),
    (13, '{"unix_time": 1, "category_id": 1, "ip": null, "type": "click"}'),
    (14, '{"unix_time": 1, "category_id": 1, "ip": 7, "type": "click"}'),
    (15, "{}"),
    (16, GOOD + ",,"),
    (17, "true"),
]


def frame(spark):
    return spark.createDataFrame(MESSAGES, "id int, text string")


def test_text_after_the_object_is_no_record(spark):
    # Made-up messages: a whole record with something behind it.
    texts = [GOOD + GOOD, GOOD + "," + GOOD, GOOD + " junk}", GOOD + ",0," + GOOD, GOOD + "],[" + GOOD]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert decode_strict(df).count() == 0
    assert decode_rejects(df).count() == len(texts)


def test_extreme_epoch_has_no_window(spark):
    df = spark.createDataFrame([(-2**63,), (2**63 - 1,)], "e long")
    assert [r[0] for r in df.select(epoch_window_start("e")).collect()] == [None, None]


def test_lenient_keeps_every_message(spark):
    out = {r.id: r for r in decode_lenient(frame(spark)).collect()}
    assert len(out) == len(MESSAGES)
    for i in (1, 2, 3):
        assert (out[i].ip, out[i].type, out[i].unix_time, out[i].category_id) == ("10.0.0.1", "click", 1741000000, 1003)
    assert out[4].ip == "10.0.0.2" and out[4].unix_time == 5
    assert out[5].category_id is None and out[5].ip == "10.0.0.1"
    for i in (6, 7, 8, 9, 10, 11, 12, 14, 15, 16, 17):
        assert (out[i].ip, out[i].type, out[i].unix_time, out[i].category_id) == (None, None, None, None), i
    assert out[13].ip is None and out[13].type == "click"


def test_strict_and_rejects_partition_the_messages(spark):
    strict = {r.id for r in decode_strict(frame(spark)).collect()}
    rejects = {r.id: r for r in decode_rejects(frame(spark)).collect()}
    assert strict == {1, 2, 3, 4}
    assert set(rejects) == {m[0] for m in MESSAGES} - strict
    assert all(r.reason for r in rejects.values())
    assert rejects[7].raw == MESSAGES[6][1]


def test_status_flags(spark):
    out = {r.id: r for r in with_decoded(frame(spark)).collect()}
    assert out[15].is_record and not out[15].complete
    assert out[5].is_record and not out[5].complete
    assert not out[6].is_record and "unix_time" in out[6].reason
    assert not out[9].is_record


def test_invalid_utf8_is_replaced(spark):
    from clickflow.functions.messages import payload_text
    raw = b'{"unix_time": 1, "category_id": 2, "ip": "a", "type": "caf\xe9"}'
    df = spark.createDataFrame([(bytearray(raw),)], "value binary").select(payload_text("value").alias("text"))
    row = decode_strict(df).first()
    assert row.type == "caf�"


def test_decoding_stays_on_the_jvm(spark):
    plan = decode_lenient(frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None


def test_fields_are_decoded_without_reasons_that_nobody_reads(spark):
    for decode in (decode_lenient, decode_strict):
        assert "missing or null field" not in decode(frame(spark))._jdf.queryExecution().executedPlan().toString()
