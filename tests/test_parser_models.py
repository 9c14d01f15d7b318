"""Both line parsers against small pure-Python models of their rules, on random made-up lines."""

import calendar
import random
import re

from eventlens.sources import access_log, behavior_csv
from eventlens.sources.tables import LINES_SCHEMA
from tests.helpers import epoch

INT = re.compile(r"[+-]?[0-9]+")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def strip_cr(value):
    return value[:-1] if value.endswith("\r") else value


def model_behavior(value):
    """('blank' | 'malformed' | fields) for one behaviour CSV line."""
    text = strip_cr(value)
    if text == "":
        return "blank"
    parts = text.split(",")
    if len(parts) < 5:
        return "malformed"
    nums = []
    for i, (lo, hi) in zip((0, 1, 2, 4), ((LONG_MIN, LONG_MAX), (LONG_MIN, LONG_MAX), (INT_MIN, INT_MAX),
                                          (-62135596800, 253402300799))):
        if not INT.fullmatch(parts[i]) or not lo <= int(parts[i]) <= hi:
            return "malformed"
        nums.append(int(parts[i]))
    return (nums[0], nums[1], nums[2], parts[3], nums[3])


CLOCK = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})")
OFFSET = re.compile(r"([+-])([0-9]{2})([0-9]{2})")


def model_access(value):
    text = strip_cr(value)
    if text == "":
        return "blank"
    t = text.split(" ")
    if len(t) < 7:
        return "malformed"
    c, o = CLOCK.fullmatch(t[3]), OFFSET.fullmatch(t[4])
    if not c or not o or t[5] == "" or t[6] == "":
        return "malformed"
    day, month, year, hour, minute, second = (int(x) for x in c.groups())
    if year < 1 or not 1 <= month <= 12 or hour > 23 or minute > 59 or second > 59:
        return "malformed"
    if not 1 <= day <= calendar.monthrange(year, month)[1]:
        return "malformed"
    local = calendar.timegm((year, month, day, hour, minute, second))
    shift = (int(o.group(2)) * 3600 + int(o.group(3)) * 60) * (-1 if o.group(1) == "-" else 1)
    return (t[0], t[2], local - shift, t[5], t[6])


def random_behavior_line(rng):
    pieces = ["1", "-7", "+3", "007", "12x", "", " 5", "1.5e9", "99999999999999999999", "2147483648", "pv",
              "PV", "１", "NaN", "1511658000", "1511658000000", "-62135596801", "253402300799"]
    fields = [rng.choice(pieces) for _ in range(rng.choice([0, 1, 4, 5, 5, 5, 6, 8]))]
    line = ",".join(fields)
    return line + rng.choice(["", "", "\r", "\r\r", ","])


def random_access_line(rng):
    clocks = ["02/03/2026:10:05:03", "29/02/2024:23:59:59", "29/02/2025:00:00:00", "31/04/2026:10:00:00",
              "02/03/2026:24:00:00", "02/03/2026:10:60:00", "2/03/2026:10:05:03", "02/13/2026:10:05:03",
              "00/01/2026:00:00:00", "01/01/0000:00:00:00"]
    offsets = ["+0000", "+0800", "-0500", "+000", "0000", "+0530", "-1200", ""]
    tokens = [rng.choice(["10.0.0.1", "::1", ""]), "-", rng.choice(["-", "bob"]), rng.choice(clocks),
              rng.choice(offsets), rng.choice(["GET", "get", ""]), rng.choice(["/a", "/b?q=1", "", "/ü"])]
    tokens = tokens[: rng.choice([3, 6, 7, 7, 7, 7, 8])] + (["extra"] if rng.random() < 0.2 else [])
    sep = rng.choice([" ", " ", " ", "  "])
    return sep.join(tokens) + rng.choice(["", "", "\r"])


def classify(row):
    return "blank" if row.blank else ("malformed" if row.reason is not None else "valid")


def test_behavior_parser_matches_model(spark):
    rng = random.Random(11)
    values = [random_behavior_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)
    for row in behavior_csv.parse_behavior_lines(df).collect():
        want = model_behavior(row.value)
        got = classify(row)
        if isinstance(want, tuple):
            assert got == "valid", row.value
            assert (row.user_id, row.item_id, row.category_id, row.behavior, int(epoch(row.ts))) == want
        else:
            assert got == want, row.value


def test_access_parser_matches_model(spark):
    rng = random.Random(12)
    values = [random_access_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)
    for row in access_log.parse_access_log(df).collect():
        want = model_access(row.value)
        got = classify(row)
        if isinstance(want, tuple):
            assert got == "valid", row.value
            assert (row.ip, row.user_id, int(epoch(row.ts)), row.method, row.url) == want, row.value
        else:
            assert got == want, row.value
