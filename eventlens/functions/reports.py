"""Text rendered from results: ranking reports and login alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import utc_wall_clock

# Labels of the fixed hot-items report: "time", "item id", "views".
TIME_LABEL = "时间："
ITEM_LABEL = "商品ID="
ITEM_VIEWS_LABEL = "浏览量="
# Labels of the fixed hot-URL report: "Url", "traffic".
URL_LABEL = "Url="
URL_VIEWS_LABEL = "流量="
# The report opens with a rule of 20 '=' and closes with one of 21.
OPEN_RULE = "=" * 20
CLOSE_RULE = "=" * 21


def ranking_report(ranked: DataFrame, key: str, measure: str = "view_count",
                   key_label: str = ITEM_LABEL, count_label: str = ITEM_VIEWS_LABEL,
                   time_label: str = TIME_LABEL) -> DataFrame:
    """One text block per window: a rule, the UTC window end, one line per rank, a rule, a blank line.

    ``ranked`` has ``window_end``, ``rank``, ``key`` and ``measure``; each window
    holds at most N rows, so gathering them per window is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", F.col(key).cast("string").alias("k"),
                                                    F.col(measure).cast("string").alias("n"))))

    def line(e: Column) -> Column:
        return F.concat(F.lit("No"), e["rank"].cast("string"), F.lit(":  " + key_label), e["k"],
                        F.lit("  " + count_label), e["n"], F.lit("\n"))

    stamp = F.date_format(utc_wall_clock(F.col("window_end")), "yyyy-MM-dd HH:mm:ss")
    return ranked.groupBy("window_end").agg(entries.alias("_e")).select(
        "window_end",
        F.concat(
            F.lit(OPEN_RULE + "\n" + time_label), stamp, F.lit(".0\n"),
            F.array_join(F.transform("_e", line), ""),
            F.lit(CLOSE_RULE + "\n\n"),
        ).alias("report"),
    )


def alert_text(*cols: Column) -> Column:
    """``a+b+c`` from the given columns, with a null written as empty text."""
    return F.concat_ws("+", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
