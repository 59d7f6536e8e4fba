"""Parse landed daily CSV files that are stored as one row per text line.

The lines of one ``path`` form a file; line 1 is its header. Splitting is
one regex pass per line inside generated code, so quoted fields may hold
commas and doubled quotes. Types are then applied from the declared layout with
strict patterns, so junk becomes null instead of a guessed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelbeam.functions.text import FIVE_DIGITS, PLAIN_DECIMAL, trim_space
from fuelbeam.schemas import STATION_TEXT_COLUMNS

# Columns of a daily price file, bound by position.
PRICE_FIELDS = ["date", "station_uuid", "diesel", "e5", "e10", "diesel_change", "e5_change", "e10_change"]
# Report time as published: local time with an optional hour offset ('+01').
REPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2})?\z"
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DAY_IN_PATH = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*\z"


# One CSV field after its separating comma: a quoted field (doubled quotes inside) or plain text.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """All CSV fields of a line as text: quotes removed, doubled quotes undone.

    One linear regex pass over ``',' + line`` yields every field; commas
    inside quoted fields do not split. The field count is the array size.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(t)

    return F.transform(tokens, unquote)


def day_of_path(path: Column) -> Column:
    return F.regexp_extract(path, DAY_IN_PATH, 1).try_cast("date")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file: header skipped, one trailing CR removed, empty lines dropped."""
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    return lines.where(F.col("line_no") > 1).withColumn("text", body).where(F.col("text") != "")


def parse_report_time(text: Column) -> Column:
    """Instant of 'yyyy-MM-dd HH:mm:ss[+HH]'; no offset means UTC; other forms or impossible times give null."""
    with_offset = F.when(text.rlike(r"[+-][0-9]{2}\z"), text).otherwise(F.concat(text, F.lit("+00")))
    return F.when(text.rlike(REPORT_TIME), F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd HH:mm:ssX")))


def _number(text: Column) -> Column:
    return F.when(text == "NaN", F.lit(float("nan"))).when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def _flag(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def _split_price_lines(lines: DataFrame) -> DataFrame:
    body = data_lines(lines).select("path", "line_no", "line", csv_fields(F.col("text")).alias("f"))
    return body.withColumn("n_fields", F.size("f"))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Typed price reports from landed price lines, bound by position; bad fields become null."""
    return _typed_prices(_split_price_lines(lines))


def _typed_prices(split: DataFrame, *others: str) -> DataFrame:
    f = F.col("f")
    return split.select(
        *others,
        "path",
        "line_no",
        parse_report_time(F.get(f, 0)).alias("date"),
        F.nullif(F.get(f, 1), F.lit("")).alias("station_uuid"),
        _number(F.get(f, 2)).alias("diesel"),
        _number(F.get(f, 3)).alias("e5"),
        _number(F.get(f, 4)).alias("e10"),
        _flag(F.get(f, 5)).alias("diesel_change"),
        _flag(F.get(f, 6)).alias("e5_change"),
        _flag(F.get(f, 7)).alias("e10_change"),
        day_of_path(F.col("path")).alias("file_day"),
    )


def _price_fault(f: Column, n_fields: Column) -> Column:
    numbers_ok = F.lit(True)
    for i in range(2, 8):
        numbers_ok = numbers_ok & (F.get(f, i).isNull() | (F.get(f, i) == "") | (F.get(f, i) == "NaN") | F.get(f, i).rlike(PLAIN_DECIMAL))
    return (
        F.when(n_fields != 8, "field_count")
        .when(parse_report_time(F.coalesce(F.get(f, 0), F.lit(""))).isNull(), "bad_date")
        .when(F.get(f, 1).isNull() | (F.get(f, 1) == ""), "missing_station")
        .when(~numbers_ok, "bad_number")
    )


def price_line_faults(lines: DataFrame) -> DataFrame:
    """Landed price lines that break the layout, with the first reason that applies."""
    split = _split_price_lines(lines).withColumn("reason", _price_fault(F.col("f"), F.col("n_fields")))
    return split.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def clean_price_lines(lines: DataFrame) -> DataFrame:
    """Only the lines without fault, parsed (the counterpart of the quarantine)."""
    return _typed_prices(_split_price_lines(lines).where(_price_fault(F.col("f"), F.col("n_fields")).isNull()))


def judged_price_lines(lines: DataFrame) -> DataFrame:
    """All price lines in one pass: parsed, with ``reason`` and the ``line`` itself where one breaks the layout."""
    return _typed_prices(_with_reason(_split_price_lines(lines), _price_fault(F.col("f"), F.col("n_fields"))), "reason", "line")


def _with_reason(split: DataFrame, reason: Column) -> DataFrame:
    judged = split.withColumn("reason", reason)
    return judged.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def station_headers(lines: DataFrame) -> DataFrame:
    """``(path, header)``: the column names of each landed station file."""
    first = F.regexp_replace(F.regexp_replace(F.col("line"), "^﻿", ""), "\r\\z", "")
    return lines.where(F.col("line_no") == 1).select("path", F.split(first, ",").alias("header"))


def _split_station_lines(lines: DataFrame) -> DataFrame:
    body = data_lines(lines).join(station_headers(lines), "path")
    split = body.select("path", "line_no", "line", "header", csv_fields(F.col("text")).alias("f"))
    return split.withColumn("n_fields", F.size("f"))


def _bind(column: str) -> Column:
    idx = F.array_position(F.col("header"), column).cast("int")
    value = F.when(idx > 0, F.try_element_at(F.col("f"), F.greatest(idx, F.lit(1))))
    return F.nullif(value, F.lit(""))


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Station rows bound by each file's header names; text kept as written, day from the file name."""
    return _named_station_fields(_split_station_lines(lines))


def _named_station_fields(split: DataFrame, *others: str) -> DataFrame:
    return split.select(
        *others, "path", "line_no", day_of_path(F.col("path")).alias("day"), *[_bind(c).alias(c) for c in STATION_TEXT_COLUMNS]
    )


def _station_fault() -> Column:
    uuid, lat, lon, post = _bind("uuid"), trim_space(_bind("latitude")), trim_space(_bind("longitude")), _bind("post_code")

    def bad_coordinate(c: Column) -> Column:
        return c.isNotNull() & (c != "") & ~c.rlike(PLAIN_DECIMAL)

    return (
        F.when(F.col("n_fields") != F.size("header"), "field_count")
        .when(uuid.isNull(), "missing_uuid")
        .when(~uuid.rlike(UUID_TEXT), "bad_uuid")
        .when(bad_coordinate(lat) | bad_coordinate(lon), "bad_coordinates")
        .when(~F.coalesce(post.rlike(FIVE_DIGITS), F.lit(False)), "bad_post_code")
    )


def station_line_faults(lines: DataFrame) -> DataFrame:
    """Landed station lines with a fault, with the first reason that applies."""
    split = _split_station_lines(lines).withColumn("reason", _station_fault())
    return split.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def clean_station_lines(lines: DataFrame) -> DataFrame:
    """Only the station lines without fault, bound by header name."""
    return _named_station_fields(_split_station_lines(lines).where(_station_fault().isNull()))


def judged_station_lines(lines: DataFrame) -> DataFrame:
    """As ``judged_price_lines``, for landed station lines."""
    return _named_station_fields(_with_reason(_split_station_lines(lines), _station_fault()), "reason", "line")
