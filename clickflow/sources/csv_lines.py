"""Headed CSV clickstream exports: parse raw lines into the typed five-column table.

The lines arrive as rows ``(file, line_no, line)``, so the parse is a projection that
runs on every task; no file has to be read by one reader. Rules:

* a trailing carriage return and a leading byte-order mark are ignored;
* blank lines and lines equal to the header are skipped;
* fields split at commas outside double quotes; enclosing quotes are removed and a
  doubled quote inside them is one quote; text is otherwise kept exactly;
* an empty field is NULL; ``eventTime`` is ``yyyy-MM-dd HH:mm:ss`` read as UTC;
* a line is rejected when it has other than five fields or a non-empty time that is not
  a real time in exactly that form.

:func:`csv_scan` reads the same exports straight from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import format_epoch_millis
from clickflow.schemas import CLICK_COLUMNS
from clickflow.sources.text_files import number_lines, quoted_records, text_file_lines

HEADER = "category,product,userId,eventTime,eventType"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A comma, then a field: text without quotes and commas, and quoted parts, of which the last may
# be open to the end of the line. Possessive, so that time and stack do not grow with the quotes.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

REASON_FIELDS = "expected 5 fields, found "
REASON_TIME = "eventTime is not a valid yyyy-MM-dd HH:mm:ss time"


def clean_line(line: str | Column) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"\r\z", ""), "^\ufeff", "")


def unquote(field: Column, keep_empty: bool = False) -> Column:
    """Remove enclosing quotes and undouble the quotes inside them. An empty field is NULL; so is
    an empty pair of quotes, unless ``keep_empty`` makes it an empty text."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(quoted | (value != ""), value) if keep_empty else F.when(value != "", value)


def parse_time_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; NULL unless it is a real time in exactly
    that form (the session time zone plays no part)."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))
    return F.when(text.rlike(_TIME_SHAPE), parsed)


def parse_lines(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Every non-skipped line with its fields, ``eventTime`` and ``reason`` (NULL when
    accepted). Columns: file, line_no, line, the five fields, reason. ``keep_empty`` as for
    :func:`unquote`."""
    text = clean_line("line")
    staged = lines.select("file", "line_no", "line", text.alias("_text"))
    staged = staged.filter((F.col("_text") != "") & (F.col("_text") != HEADER))
    staged = staged.withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD), F.lit(1)))
    n = F.size("_fields")
    values = [unquote(F.get(F.col("_fields"), i), keep_empty) for i in range(5)]
    raw_time = values[3]
    time = parse_time_utc(raw_time)
    reason = (F.when(n != 5, F.concat(F.lit(REASON_FIELDS), n.cast("string")))
               .when(raw_time.isNotNull() & time.isNull(), F.lit(REASON_TIME)))
    parsed = F.struct(
        *[values[i].alias(CLICK_COLUMNS[i]) for i in (0, 1, 2)],
        F.when(n == 5, time).alias("eventTime"),
        values[4].alias("eventType"),
        reason.alias("reason"))
    # A one-row generator keeps later filters on the parsed fields above the parse, so
    # each line is split once rather than once per field the filter refers to.
    return staged.select("file", "line_no", "line", F.inline(F.array(parsed)))


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Typed clickstream rows of accepted lines, with their file and line number."""
    return parsed.filter(F.col("reason").isNull()).select("file", "line_no", *CLICK_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their original text and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def csv_scan(spark: SparkSession, path: str, exchange: bool = False) -> DataFrame:
    """Lines of the headed CSV export files under ``path``, parsed as by :func:`parse_lines`.

    Every line but blank ones and headers is there: :func:`accepted_events` and
    :func:`rejected_lines` tell them apart. Large files are read in parts.

    ``exchange=True`` reads files of :func:`write_csv`, whose quoted fields may hold line breaks and
    whose empty texts are no NULLs. Raw exports are read line by line, as a stray quote must not
    spoil the lines after it."""
    lines = number_lines(text_file_lines(spark, path, stream=False))
    records = quoted_records(lines) if exchange else lines
    return parse_lines(records.withColumnRenamed("value", "line"), keep_empty=exchange)


def write_csv(events: DataFrame, path: str) -> None:
    """Write a typed clickstream as headed CSV files in the new folder ``path``.

    Fields are quoted where needed, with inner quotes doubled; NULL is an empty field and an empty
    text a pair of quotes. ``eventTime`` is written in UTC and whole seconds."""
    def field(c: Column) -> Column:
        plain = F.coalesce(F.length(c) > 0, F.lit(True)) & ~F.coalesce(c.rlike(r'[",\r\n\x{FEFF}]|^\s|\s\z'), F.lit(False))
        return F.when(plain, F.coalesce(c, F.lit(""))).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))

    time = F.when(F.col("eventTime").isNotNull(), format_epoch_millis(F.unix_millis("eventTime")))
    line = F.concat_ws(",", *[field(time if name == "eventTime" else F.col(name)) for name in CLICK_COLUMNS])
    # The lower 33 bits number the rows of a partition, which becomes a file: the first brings the header.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    events.select(F.when(first, F.concat(F.lit(HEADER + "\n"), line)).otherwise(line).alias("value")).write.text(path)
