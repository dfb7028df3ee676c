"""Decoding of activity messages: UTF-8 text of one JSON object per message.

A message text is a *record* when, after removing surrounding white space and one
trailing comma, it is one JSON object whose ``unix_time`` and ``category_id`` (when
present and not null) are JSON integers and whose ``ip`` and ``type`` are JSON strings.
Other keys are ignored. Quoted numbers, fractions, booleans, nested values, arrays,
bare scalars and truncated text are not records.

The check runs on the JVM: ``try_parse_json`` builds a variant once per message, and
``schema_of_variant`` of each field tells a quoted number (``STRING``) from an integer
(``BIGINT``) without a Python UDF. The steps are separate projections so that Spark
parses each message once rather than once per derived column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import col

ACTIVITY_FIELDS = ("ip", "type", "unix_time", "category_id")
FIELD_TYPES = {"ip": "string", "type": "string", "unix_time": "bigint", "category_id": "bigint"}
# JSON types each field may have; VOID is an explicit JSON null.
ALLOWED_JSON_TYPES = {"string": ("STRING", "VOID"), "bigint": ("BIGINT", "VOID")}

# Reasons a message is not a whole record (free wording).
REASON_NOT_OBJECT = "not a single JSON object"
REASON_NOT_JSON = "not valid JSON"
REASON_WRONG_TYPE = "field of the wrong JSON type: "
REASON_MISSING = "missing or null field: "

# JSON white space around a message.
_WHITE = " \t\n\r"


def payload_text(value: str | Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(col(value).cast("string"))


def trimmed_text(text: str | Column) -> Column:
    """Text without surrounding white space and without one trailing comma."""
    stripped = F.trim(col(text), F.lit(_WHITE))
    return F.when(stripped.endswith(","), F.left(stripped, F.length(stripped) - 1)).otherwise(stripped)


def unquoted_text(text: str | Column) -> Column:
    """The content of a text that is one JSON string, as some producers send a whole object; any
    other text stays as it is."""
    t = trimmed_text(text)
    # Inside an array and followed by a mark, the text has to be exactly one value.
    parsed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))
    alone = (F.try_variant_get(parsed, "$[1]", "int") == 0) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(t.startswith('"'), F.coalesce(F.when(alone, F.try_variant_get(parsed, "$[0]", "string")), col(text))).otherwise(col(text))


def with_decoded(df: DataFrame, text_col: str = "text", quoted_numbers: bool = False,
                 status: Sequence[str] = ("is_record", "complete", "reason")) -> DataFrame:
    """Add the four fields (NULL when absent, JSON null or not a record), ``is_record``,
    ``complete`` (a record with all four fields non-NULL) and ``reason`` (why a message
    is not complete, NULL when it is). With ``quoted_numbers``, a string of digits also
    counts as an integer. ``status`` names those of the last three columns that are needed: the
    others are not computed."""
    staged = df.withColumn("_t", trimmed_text(text_col)).withColumn("_shaped", F.col("_t").startswith("{")
                                                & F.rtrim("_t", F.lit(_WHITE)).endswith("}"))
    # Inside an array and followed by a mark, the text has to be exactly one value.
    staged = staged.withColumn("_w", F.when(F.col("_shaped"), F.try_parse_json(F.concat(F.lit("["), "_t", F.lit(",0]")))))
    alone = (F.try_variant_get("_w", "$[1]", "int") == 0) & F.variant_get("_w", "$[2]", "variant").isNull()
    staged = staged.withColumn("_v", F.when(alone, F.variant_get("_w", "$[0]", "variant"))).drop("_t", "_w")
    for name in ACTIVITY_FIELDS:
        staged = staged.withColumn(f"_jt_{name}", F.schema_of_variant(F.variant_get("_v", f"$.{name}", "variant")))
    valid = {n: F.coalesce(F.col(f"_jt_{n}").isin(*ALLOWED_JSON_TYPES[FIELD_TYPES[n]]), F.lit(True))
             for n in ACTIVITY_FIELDS}
    values = {n: F.try_variant_get("_v", f"$.{n}", FIELD_TYPES[n]) for n in ACTIVITY_FIELDS}
    if quoted_numbers:
        for n in ("unix_time", "category_id"):
            written = F.try_variant_get("_v", f"$.{n}", "string")
            quoted = (F.col(f"_jt_{n}") == "STRING") & written.rlike(r"^-?[0-9]+\z")
            values[n] = F.when(quoted, written.try_cast("bigint")).otherwise(values[n])
            valid[n] = valid[n] | F.coalesce(quoted & values[n].isNotNull(), F.lit(False))
    is_record = F.col("_v").isNotNull() & valid["ip"] & valid["type"] & valid["unix_time"] & valid["category_id"]
    staged = staged.withColumn("is_record", is_record)
    for name in ACTIVITY_FIELDS:
        staged = staged.withColumn(name, F.when(F.col("is_record"), values[name]))
    complete = F.col("is_record")
    for name in ACTIVITY_FIELDS:
        complete = complete & F.col(name).isNotNull()
    staged = staged.withColumn("complete", complete)
    wrong = F.concat_ws(", ", *[F.when(~valid[n], F.lit(n)) for n in ACTIVITY_FIELDS])
    missing = F.concat_ws(", ", *[F.when(F.col(n).isNull(), F.lit(n)) for n in ACTIVITY_FIELDS])
    reason = (F.when(F.col("complete"), F.lit(None).cast("string"))
               .when(~F.col("_shaped"), F.lit(REASON_NOT_OBJECT))
               .when(F.col("_v").isNull(), F.lit(REASON_NOT_JSON))
               .when(~F.col("is_record"), F.concat(F.lit(REASON_WRONG_TYPE), wrong))
               .otherwise(F.concat(F.lit(REASON_MISSING), missing)))
    staged = staged.withColumn("reason", reason)
    # Pass the decoded values through a one-row generator: filters on them (strict
    # decoding, windows) then stay above it instead of being pushed down and re-parsing
    # each message.
    decoded = [*ACTIVITY_FIELDS, *status]
    carried = [c for c in df.columns if c not in decoded]
    return staged.select(*carried, F.inline(F.array(F.struct(*decoded))))


def _keep(df: DataFrame, text_col: str, keep: list[str] | None) -> list[str]:
    return keep if keep is not None else [c for c in df.columns if c != text_col]


def decode_lenient(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every message with its four fields; NULL for absent fields, all NULL for a non-record."""
    cols = _keep(df, text_col, keep)
    return with_decoded(df, text_col, status=()).select(*cols, *ACTIVITY_FIELDS)


def decode_strict(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Only messages that are records with all four fields present and non-NULL."""
    cols = _keep(df, text_col, keep)
    return with_decoded(df, text_col, status=["complete"]).filter(F.col("complete")).select(*cols, *ACTIVITY_FIELDS)


def decode_rejects(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The complement of :func:`decode_strict`: raw text and the reason it was dropped."""
    cols = _keep(df, text_col, keep)
    return with_decoded(df, text_col).filter(~F.col("complete")).select(
        *cols, F.col(text_col).alias("raw"), "reason")


def decode_repaired(df: DataFrame, text_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Rejected messages that hold a whole record after all, once quotes around the whole text or
    around its numbers are taken off."""
    cols = _keep(df, text_col, keep)
    return with_decoded(df.withColumn(text_col, unquoted_text(text_col)), text_col, quoted_numbers=True).filter("complete").select(
        *cols, *ACTIVITY_FIELDS)


def decode_with_status(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Lenient fields plus ``is_record``, ``complete`` and ``reason`` in one pass."""
    cols = _keep(df, text_col, keep)
    return with_decoded(df, text_col).select(*cols, text_col, *ACTIVITY_FIELDS, "is_record", "complete", "reason")
