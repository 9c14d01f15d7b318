"""Text files as streams: lines keep their numbers over restarts, and each window is reported once. All files are made up."""

import pathlib

from eventlens.sources import behavior_csv
from eventlens.streaming import text_files

TEXTS = {
    "a.csv": "one\n\n  two \t\r\nthr\ree\r\r\nÜ x\x85\none\n",
    "b.csv": "\n\n",
    "c d+%41.csv": "no line feed at the end",
    "e.csv": "",
    "f.csv": "".join(f"line {i}\n" for i in range(3000)),
}


def expected(text):
    lines = text.split("\n")
    lines = lines[:-1] if lines[-1] == "" else lines
    return [line.removesuffix("\r") for line in lines]


def test_every_line_is_loaded_once_with_its_number(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # files are read in several splits
    try:
        for names in (["a.csv", "b.csv"], ["c d+%41.csv", "e.csv", "f.csv"], []):
            for name in names:
                (landing / name).write_bytes(TEXTS[name].encode())
            stream = text_files.text_stream(spark, str(landing), files_per_batch=1)
            text_files.load_line_table(stream, "shop", table, str(tmp_path / "checkpoint")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = text_files.read_line_table(spark, table).collect()
    files = sorted({r.file_name for r in rows})
    found = [[r.value for r in sorted((r for r in rows if r.file_name == f), key=lambda r: r.line_no)] for f in files]
    assert found == [expected(t) for name, t in sorted(TEXTS.items()) if t]
    assert {r.source for r in rows} == {"shop"}
    assert all(sorted(r.line_no for r in rows if r.file_name == f) == list(range(1, len(v) + 1)) for f, v in zip(files, found))


def test_a_window_is_reported_when_a_later_view_arrives_and_never_again(spark, tmp_path):
    landing, sink = tmp_path / "landing", str(tmp_path / "reports")
    landing.mkdir()
    shown = []

    def deliver(name, *lines):
        pathlib.Path(landing / name).write_text("".join(f"{line}\n" for line in lines))
        stream = text_files.text_stream(spark, str(landing))
        text_files.start_quarantine(stream, behavior_csv.parse_behavior_lines, str(tmp_path / "rejects"), str(tmp_path / "c1")).awaitTermination()
        text_files.start_hot_items_report(stream, sink, str(tmp_path / "c2"), size="10 minutes", slide="10 minutes", show=shown.append, state_partitions=2).awaitTermination()

    deliver("1.csv", "1,7,1,pv,0", "2,7,1,pv,5", "2,8,1,pv,599", "2,8,1,buy,599", "broken")
    assert shown == []
    deliver("2.csv", "1,9,1,pv,600", "x,1,1,pv,1")
    assert len(shown) == 1 and "ID=7 " in shown[0] and "00:10:00" in shown[0]
    deliver("3.csv", "1,9,1,pv,3", "1,9,1,pv,1200")  # the first view is late for its window
    deliver("4.csv", "1,9,1,pv,1201")
    assert ["00:10:00" in text for text in shown] == [True, False]
    assert text_files.read_reports(spark, sink).count() == 2
    rejects = spark.read.option("basePath", str(tmp_path / "rejects")).parquet(str(tmp_path / "rejects" / "batch_id=*"))
    assert sorted((r.line_no, r.value) for r in rejects.collect()) == [(2, "x,1,1,pv,1"), (5, "broken")]
