"""Continuous sequence detectors with keyed state and event-time timeouts.

Rows of a key reach the function in no particular order, so each key keeps a
reorder buffer.  Rows at or before the watermark can no longer be preceded by
new arrivals (Spark drops rows older than the watermark), so they are
processed in ``(ts, seq)`` order exactly as the batch operators process a
whole key.

State is grouped by a hash bucket of the key rather than by the key itself:
one Python call per bucket and micro-batch handles every key of the bucket,
instead of one call per key.  A bucket's single timeout is set to the
earliest pending time of its keys: a buffered row, a burst's timer or an
order's deadline.  Keys with nothing pending are dropped from the state, and
empty buckets are removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.windows import duration_micros
from eventlens.session import ship_library

# State is stored per bucket, so a stream must keep its number of buckets for as long as it keeps its checkpoint.
STATE_BUCKETS = 256
STATE_SCHEMA = T.StructType([T.StructField("doc", T.StringType())])

# Per-key step: (key value, key state, watermark in micros) -> (output rows, pending times, keep state).
Step = Callable[[object, dict, int], tuple[list[tuple], list[int], bool]]


def _as_ts(us: int) -> pd.Timestamp:
    return pd.Timestamp(us * 1000, unit="ns", tz="UTC")


def _ready(kd: dict, wm_us: int) -> list[list]:
    """Pop a key's buffered rows at or before the watermark, in (ts, seq) order."""
    kd["buf"].sort(key=lambda r: (r[0], r[1]))
    ready = [r for r in kd["buf"] if r[0] <= wm_us]
    kd["buf"] = [r for r in kd["buf"] if r[0] > wm_us]
    return ready


def _detector(events: DataFrame, key: str, columns: list[str], delay: str, step: Step,
              schema: T.StructType, buckets: int) -> DataFrame:
    """Run ``step`` for every key with state grouped in hash buckets of ``key``."""
    ship_library(events.sparkSession)
    names = schema.fieldNames()

    def run(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState):
        wm_ms = state.getCurrentWatermarkMs()
        wm_us = wm_ms * 1000
        doc = json.loads(state.get[0]) if state.exists else {}
        for pdf in pdfs:
            if pdf.empty:
                continue
            ts = pdf["_us"].tolist()
            keys = pdf[key].tolist()
            seq = pdf["seq"].astype("int64").tolist()
            rest = [pdf[c].astype(object).where(pdf[c].notna(), None).tolist() for c in columns]
            for i in range(len(ts)):
                if ts[i] > wm_us:
                    kd = doc.setdefault(str(keys[i]), {"k": keys[i], "buf": []})
                    kd["buf"].append([ts[i], seq[i], *[col[i] for col in rest]])
        out: list[tuple] = []
        pending: list[int] = []
        for name in list(doc):
            kd = doc[name]
            rows, times, keep = step(kd["k"], kd, wm_us)
            out.extend(rows)
            if kd["buf"] or keep:
                pending.extend([r[0] for r in kd["buf"]] + times)
            else:
                del doc[name]
        if doc:
            state.update((json.dumps(doc),))
            if pending:
                state.setTimeoutTimestamp(max(min(pending) // 1000, wm_ms + 1))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=names)

    return (
        events.filter(F.col(key).isNotNull() & F.col("ts").isNotNull())
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["seq"])
        .select(key, "seq", *columns, "ts", F.unix_micros("ts").alias("_us"), F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("_bucket"))
        .groupBy("_bucket")
        .applyInPandasWithState(run, schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )


def _bursts(kd: dict, ready: list[list], wm_us: int, d_us: int, fail: str) -> tuple[list[tuple], list[int], bool]:
    """Bursts whose timer has fired as (first failure, size, fire time), the pending timers, whether to keep the state."""
    recent, opened = kd.get("recent", []), kd.setdefault("open", {})
    for row in ready:
        recent = [t for t in recent if t >= row[0] - d_us] + [row[0]]
        if row[2] == fail:
            opened.setdefault(str(min(recent) + d_us), [0, row])[0] += 1
    fired = [(*opened.pop(fire), int(fire)) for fire in list(opened) if int(fire) <= wm_us]
    kd["recent"] = [t for t in recent if t >= wm_us - d_us]
    return [(row, size, fire) for size, row, fire in fired if size >= 2], [int(f) for f in opened], bool(opened or kd["recent"])


def _failure_pairs(kd: dict, ready: list[list], wm_us: int, d_us: int, fail: str) -> tuple[list[tuple], bool]:
    """Failures right after another one as (second, first), and whether the last event still matters."""
    found, last = [], kd.pop("last", None)
    for row in ready:
        if last and last[2] == fail and row[2] == fail and row[0] - last[0] < d_us:
            found.append((row, last))
        last = row
    keep = bool(last and last[0] + d_us > wm_us)
    if keep:
        kd["last"] = last
    return found, keep


BURST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("fire_ts", T.TimestampType()),
])


def login_bursts_stream(events: DataFrame, within="2 seconds", delay="10 seconds", fail: str = "fail",
                        buckets: int = STATE_BUCKETS) -> DataFrame:
    """Streaming failure bursts per user: the first failure of each group flushed by one timer.

    Same rows as the batch burst detector for every event not dropped as late.
    """
    d_us = duration_micros(within)

    def step(user, kd, wm_us):
        found, pending, keep = _bursts(kd, _ready(kd, wm_us), wm_us, d_us, fail)
        rows = [(user, ip, event_type, _as_ts(ts), seq, size, _as_ts(fire))
                for (ts, seq, event_type, ip), size, fire in found]
        return rows, pending, keep

    return _detector(events, "user_id", ["event_type", "ip"], delay, step, BURST_SCHEMA, buckets)


PAIR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("first_seq", T.LongType()),
    T.StructField("first_ts", T.TimestampType()), T.StructField("alert", T.StringType()),
])


def consecutive_login_stream(events: DataFrame, within="2 seconds", delay="10 seconds", fail: str = "fail",
                             buckets: int = STATE_BUCKETS) -> DataFrame:
    """Streaming alerts for a failed login right after another less than ``within`` earlier, in event-time order."""
    d_us = duration_micros(within)

    def step(user, kd, wm_us):
        found, keep = _failure_pairs(kd, _ready(kd, wm_us), wm_us, d_us, fail)
        rows = [(user, ip, event_type, _as_ts(ts), seq, first[1], _as_ts(first[0]), "+".join([str(user), ip or "", event_type]))
                for (ts, seq, event_type, ip), first in found]
        return rows, [], keep

    return _detector(events, "user_id", ["event_type", "ip"], delay, step, PAIR_SCHEMA, buckets)


ALERT_SCHEMA = T.StructType([
    T.StructField("alert_kind", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType()),
])


def login_alerts_stream(events: DataFrame, within="2 seconds", delay="10 seconds", fail: str = "fail",
                        buckets: int = STATE_BUCKETS) -> DataFrame:
    """Both login detectors in one pass over the stream, one row per alert.

    ``burst`` rows hold the first failure of a burst, ``consecutive`` rows the
    second failure of a pair; a failure can give both.
    """
    d_us = duration_micros(within)

    def step(user, kd, wm_us):
        ready = _ready(kd, wm_us)
        bursts, pending, keep_bursts = _bursts(kd, ready, wm_us, d_us, fail)
        pairs, keep_pairs = _failure_pairs(kd, ready, wm_us, d_us, fail)
        found = [("burst", b[0]) for b in bursts] + [("consecutive", p[0]) for p in pairs]
        rows = [(kind, user, ip, event_type, _as_ts(ts), seq) for kind, (ts, seq, event_type, ip) in found]
        return rows, pending, keep_bursts or keep_pairs

    return _detector(events, "user_id", ["event_type", "ip"], delay, step, ALERT_SCHEMA, buckets)


OUTCOME_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("create_seq", T.LongType()),
    T.StructField("create_ts", T.TimestampType()), T.StructField("outcome", T.StringType()),
])


def order_outcomes_stream(events: DataFrame, within="15 seconds", delay="30 seconds", create: str = "create",
                          pay: str = "pay", buckets: int = STATE_BUCKETS) -> DataFrame:
    """Streaming order outcomes: each create succeeds on a pay less than ``within`` later, else times out.

    A timeout is emitted once the watermark passes the create's deadline,
    even when the order receives no further events.
    """
    d_us = duration_micros(within)

    def step(order, kd, wm_us):
        opened = kd.setdefault("open", [])
        out = []
        for ts, seq, event_type in _ready(kd, wm_us):
            if event_type == create:
                opened.append([ts, seq])
            elif event_type == pay:
                out.extend((order, c_seq, _as_ts(c_ts), "success" if ts - c_ts < d_us else "timeout")
                           for c_ts, c_seq in opened)
                opened = []
        out.extend((order, c_seq, _as_ts(c_ts), "timeout") for c_ts, c_seq in opened if c_ts + d_us <= wm_us)
        kd["open"] = [c for c in opened if c[0] + d_us > wm_us]
        return out, [c[0] + d_us for c in kd["open"]], bool(kd["open"])

    return _detector(events, "order_id", ["event_type"], delay, step, OUTCOME_SCHEMA, buckets)
