"""Parsing landing lines: valid rows, blank lines and the quarantine.

All lines here are made up for the tests; some are deliberately broken.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.plans.traffic import rank_hot_urls
from eventlens.sources import access_log, behavior_csv
from eventlens.sources.tables import LINES_SCHEMA
from eventlens.operators.windows import sliding_count
from tests.helpers import epoch


def lines(spark, values):
    return spark.createDataFrame([(i, "f.csv", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)


BEHAVIOR_LINES = {
    "561558,3611281,965809,pv,1511658000": "valid",
    "1,2,3,buy,1511658000,extra,fields": "valid",
    "1,2,3,pv,1511658000\r": "valid",
    "+1,-2,3,pv,1511658000": "valid",
    "": "blank",
    "\r": "blank",
    "1,2,3,pv": "malformed",
    "1,2,3,pv,": "malformed",
    "a,2,3,pv,1511658000": "malformed",
    " 1,2,3,pv,1511658000": "malformed",
    "\"1\",2,3,pv,1511658000": "malformed",
    "１,2,3,pv,1511658000": "malformed",
    "999999999999999999999,2,3,pv,1511658000": "malformed",
    "1,2,99999999999,pv,1511658000": "malformed",
    "1,2,3,pv,1.5e9": "malformed",
    "1,2,3,pv,1511658000000000": "malformed",
    "1,2,3,pv,1511658000\r\r": "malformed",
    "user_id,item_id,category_id,behavior,ts": "malformed",
}


def test_behavior_lines_are_classified(spark):
    parsed = behavior_csv.parse_behavior_lines(lines(spark, list(BEHAVIOR_LINES))).collect()
    for row in parsed:
        kind = "blank" if row.blank else ("valid" if row.reason is None else "malformed")
        assert kind == BEHAVIOR_LINES[row.value], row.value


def test_behavior_sample_line_types(spark):
    row = behavior_csv.ingest_behavior_csv(lines(spark, ["561558,3611281,965809,pv,1511658000"])).first()
    assert (row.user_id, row.item_id, row.category_id, row.behavior) == (561558, 3611281, 965809, "pv")
    assert epoch(row.ts) == 1511658000


def test_ingest_fails_on_a_malformed_line_by_default(spark):
    with pytest.raises(PySparkException):
        behavior_csv.ingest_behavior_csv(lines(spark, ["1,2,3,pv,1", "bad"])).collect()
    assert behavior_csv.ingest_behavior_csv(lines(spark, ["1,2,3,pv,1", "bad"]), on_error="drop").count() == 1


# Eight made-up requests for distinct pages within one minute, arriving out of time order.
SECONDS = [3, 43, 47, 12, 7, 34, 57, 50]
DEMO = [f"192.0.2.1 - - 17/05/2015:10:05:{s:02d} +0000 GET /page/{i}" for i, s in enumerate(SECONDS)]


def test_access_log_sample_windows(spark):
    rows = access_log.ingest_access_log(lines(spark, DEMO))
    assert epoch(rows.orderBy("line_id").first().ts) * 1000 == 1431857103000
    counts = sliding_count(rows, "url", "10 minutes", "5 seconds")
    assert counts.count() == 960 and counts.filter("view_count != 1").count() == 0
    ends = counts.agg(F.countDistinct("window_end"), F.min("window_end"), F.max("window_end")).first()
    assert (ends[0], epoch(ends[1]), epoch(ends[2])) == (131, 1431857105, 1431857755)
    small = counts.groupBy("window_end").count().filter("count < 5").count()
    assert small == 13
    assert rank_hot_urls(rows).count() == 627


ACCESS_LINES = {
    "10.0.0.1 - - 02/03/2026:10:05:03 +0000 GET /item/1": ("valid", 1772445903),
    "10.0.0.1 - - 02/03/2026:18:05:03 +0800 GET /item/1": ("valid", 1772445903),
    "10.0.0.1 - - 02/03/2026:05:05:03 -0500 get /item/1?q=1#x": ("valid", 1772445903),
    "::1 - bob 02/03/2026:10:05:03 +0000 GET /ünï/%20 extra": ("valid", 1772445903),
    "10.0.0.1 - - 02/03/2026:10:05:03 +0000 GET /item/1\r": ("valid", 1772445903),
    "": ("blank", None),
    "10.0.0.1 - - 02/03/2026:10:05:03 +0000 GET": ("malformed", None),
    "10.0.0.1 - - 02/03/2026:10:05:03 +0000  /item/1": ("malformed", None),
    "10.0.0.1  - - 02/03/2026:10:05:03 +0000 GET /item/1": ("malformed", None),
    "10.0.0.1 - - [02/03/2026:10:05:03 +0000] \"GET /item/1\"": ("malformed", None),
    "10.0.0.1 - - 30/02/2026:10:05:03 +0000 GET /item/1": ("malformed", None),
    "10.0.0.1 - - 02/03/2026:24:05:03 +0000 GET /item/1": ("malformed", None),
    "10.0.0.1 - - 02/03/2026:10:05:60 +0000 GET /item/1": ("malformed", None),
    "10.0.0.1 - - 2/03/2026:10:05:03 +0000 GET /item/1": ("malformed", None),
    "10.0.0.1 - - 02/03/2026:10:05:03 +000 GET /item/1": ("malformed", None),
    "10.0.0.1\t- - 02/03/2026:10:05:03 +0000 GET /item/1": ("malformed", None),
}


def test_access_lines_are_classified_and_offsets_honoured(spark):
    parsed = access_log.parse_access_log(lines(spark, list(ACCESS_LINES))).collect()
    for row in parsed:
        kind = "blank" if row.blank else ("valid" if row.reason is None else "malformed")
        want_kind, want_ts = ACCESS_LINES[row.value]
        assert kind == want_kind, row.value
        if want_ts is not None:
            assert epoch(row.ts) == want_ts, row.value


def test_rejects_carry_the_line_record(spark):
    rejected = access_log.rejected_rows(access_log.parse_access_log(lines(spark, ["", "junk"]))).collect()
    assert [(r.line_no, r.value, r.file_name) for r in rejected] == [(2, "junk", "f.csv")]
    assert rejected[0].reason


def test_scan_text_numbers_lines_across_splits(spark, tmp_path):
    from eventlens.sources.text import scan_text
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, count in (("a.log", 3000), ("b.log", 17)):
        (folder / name).write_text("".join(f"{name} line {i}\n" for i in range(1, count + 1)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3017
    for r in rows:
        assert r.value == f"{r.file_name.rsplit('/', 1)[-1]} line {r.line_no}"
    assert len({r.line_id for r in rows}) == 3017
