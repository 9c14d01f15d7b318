"""Web-server access-log lines to typed request rows.

A line is seven tokens split by single spaces:
``ip ident user dd/MM/yyyy:HH:mm:ss [+-]HHMM method url``; tokens after the
seventh are ignored and empty tokens count.  The clock time is local to the
offset, so event time is the clock time minus the offset, in UTC.  Text is
kept as written: no trimming, case folding or decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sources.text import first_fault, parsed_once, without_line_break

TYPED_COLUMNS = ["ip", "user_id", "ts", "method", "url"]

CLOCK_PATTERN = "^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\\z"
OFFSET_PATTERN = "^([+-])([0-9]{2})([0-9]{2})\\z"


def event_time_from_text(clock: Column, offset: Column) -> Column:
    """UTC event time from ``dd/MM/yyyy:HH:mm:ss`` local clock text and a ``[+-]HHMM`` offset.

    Null when the text is not a real calendar date and clock time.  The shape
    is checked once with a pattern; the fields then sit at fixed positions.
    """
    shaped = F.coalesce(clock.rlike(CLOCK_PATTERN), F.lit(False)) & F.coalesce(offset.rlike(OFFSET_PATTERN),
                                                                              F.lit(False))

    def field(text: Column, pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    day, month, year = field(clock, 1, 2), field(clock, 4, 2), field(clock, 7, 4)
    hour, minute, second = field(clock, 12, 2), field(clock, 15, 2), field(clock, 18, 2)
    in_range = (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    local = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_s = field(offset, 2, 2) * 3600 + field(offset, 4, 2) * 60
    utc_us = F.unix_micros(local) - (sign * off_s).cast("bigint") * F.lit(1_000_000)
    return F.when(shaped, F.when(in_range, F.timestamp_micros(utc_us)))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add ``blank``, the typed fields and ``reason`` (null for a valid line) to each line record.

    The line is split once and each derived value is projected once, so the
    fault checks read columns instead of re-parsing the text.
    """
    text = without_line_break(F.col("value"))
    split = lines.select("*", F.split(text, " ", -1).alias("_tok"), (text == F.lit("")).alias("blank"))
    tokens = split.select("*", F.size("_tok").alias("_n"), *[F.get(F.col("_tok"), i).alias(f"_t{i}") for i in range(7)])
    timed = tokens.select(
        "*",
        F.coalesce(F.col("_t3").rlike(CLOCK_PATTERN), F.lit(False)).alias("_clock_ok"),
        F.coalesce(F.col("_t4").rlike(OFFSET_PATTERN), F.lit(False)).alias("_offset_ok"),
        event_time_from_text(F.col("_t3"), F.col("_t4")).alias("ts"),
    )
    reason = first_fault(
        (F.col("_n") >= 7, "fewer than seven tokens"),
        (F.col("_clock_ok"), "time is not dd/MM/yyyy:HH:mm:ss"),
        (F.col("_offset_ok"), "offset is not [+-]HHMM"),
        (F.col("ts").isNotNull(), "time is not a calendar date and clock time"),
        (F.col("_t5") != F.lit(""), "empty method"),
        (F.col("_t6") != F.lit(""), "empty url"),
    )
    return parsed_once(timed.select(
        *lines.columns, "blank",
        F.col("_t0").alias("ip"), F.col("_t2").alias("user_id"), "ts", F.col("_t5").alias("method"),
        F.col("_t6").alias("url"), F.when(~F.col("blank"), reason).alias("reason"),
    ))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are neither blank nor malformed."""
    return parsed.filter(~F.col("blank") & F.col("reason").isNull())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Malformed lines: ``line_id, file_name, line_no, value, reason``."""
    return parsed.filter(~F.col("blank") & F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "value", "reason")


def ingest_access_log(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed rows ``(line_id, ip, user_id, ts, method, url)``, one per valid line.

    ``on_error='fail'`` stops the job at the first malformed line it meets;
    ``'drop'`` leaves malformed lines out (see ``rejected_rows`` for them).
    """
    parsed = parse_access_log(lines).filter(~F.col("blank"))
    if on_error == "fail":
        message = F.concat(F.lit("malformed access-log line "), F.col("file_name"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason"))
                                   .otherwise(F.raise_error(message).cast("string")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return valid_rows(parsed).select("line_id", *TYPED_COLUMNS)
