"""Behaviour CSV landing lines to typed behaviour rows.

A line is ``user_id,item_id,category_id,behavior,epoch_seconds`` with no
header and no quoting; fields after the fifth are ignored.  Ids and time must
be plain ASCII integers (optional sign) that fit their types, and the time
must fall in years 1 to 9999.  Blank lines are skipped; every other line that
breaks these rules is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import event_time_from_epoch
from eventlens.sources.text import first_fault, integer_text, parsed_once, without_line_break

TYPED_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank``, the typed fields and ``reason`` (null for a valid line) to each line record.

    The line is split once and each field is cast once; the fault checks
    read those columns instead of re-parsing the text.
    """
    text = without_line_break(F.col("value"))
    split = lines.select("*", F.split(text, ",", -1).alias("_f"), (text == F.lit("")).alias("blank"))
    fields = split.select("*", F.size("_f").alias("_n"), *[F.get(F.col("_f"), i).alias(f"_t{i}") for i in range(5)])
    typed = fields.select(
        "*",
        F.col("_t0").try_cast("bigint").alias("_user"), F.col("_t1").try_cast("bigint").alias("_item"),
        F.col("_t2").try_cast("int").alias("_category"), F.col("_t4").try_cast("bigint").alias("_secs"),
        *[integer_text(F.col(f"_t{i}")).alias(f"_int{i}") for i in (0, 1, 2, 4)],
    ).withColumn("_ts", event_time_from_epoch(F.col("_secs")))
    reason = first_fault(
        (F.col("_n") >= 5, "fewer than five fields"),
        (F.col("_int0") & F.col("_user").isNotNull(), "user_id is not a bigint"),
        (F.col("_int1") & F.col("_item").isNotNull(), "item_id is not a bigint"),
        (F.col("_int2") & F.col("_category").isNotNull(), "category_id is not an int"),
        (F.col("_int4") & F.col("_secs").isNotNull(), "time is not a bigint"),
        (F.col("_ts").isNotNull(), "time outside years 1 to 9999"),
    )
    return parsed_once(typed.select(
        *lines.columns, "blank",
        F.col("_user").alias("user_id"), F.col("_item").alias("item_id"), F.col("_category").alias("category_id"),
        F.col("_t3").alias("behavior"), F.col("_ts").alias("ts"),
        F.when(~F.col("blank"), reason).alias("reason"),
    ))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are neither blank nor malformed."""
    return parsed.filter(~F.col("blank") & F.col("reason").isNull())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Malformed lines: ``line_id, file_name, line_no, value, reason``."""
    return parsed.filter(~F.col("blank") & F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "value", "reason")


def ingest_behavior_csv(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed rows ``(line_id, user_id, item_id, category_id, behavior, ts)``, one per valid line.

    ``on_error='fail'`` stops the job at the first malformed line it meets;
    ``'drop'`` leaves malformed lines out (see ``rejected_rows`` for them).
    """
    parsed = parse_behavior_lines(lines).filter(~F.col("blank"))
    if on_error == "fail":
        message = F.concat(F.lit("malformed behaviour line "), F.col("file_name"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNull(), F.col("reason"))
                                   .otherwise(F.raise_error(message).cast("string")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return valid_rows(parsed).select("line_id", *TYPED_COLUMNS)
