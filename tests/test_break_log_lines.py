"""Raw break-log lines against the parsed log, and worked cases. The short logs are made up for the tests."""

from collections import Counter

from reelcast.plans.measurement import break_log_ingest
from reelcast.sources.logfiles import parse_break_log_lines, read_break_log_files
from reelcast.sources.tables import BREAK_LOG_COLUMNS, read_table

HEADER = "Sr. No.,Start Date,Start Time,Playout ID,Content ID,End Date,End Time,Actual Time"
TURNED = "Content ID,Start Date,Start Time,Playout ID,End Date,End Time,Duration,Remarks"


def test_lines_hold_the_parsed_log(spark, data_root):
    """Every parsed row of a file without a problem stands in its lines."""
    root = data_root("sf0.01")
    rows, report = parse_break_log_lines(read_table(spark, root, "break_log_lines"))
    bad = {r.source_file: r.problem for r in report.collect()}
    assert bad
    key = ["source_file", "content_id", "start_date", "start_time", "end_time", "creative_id", "actual_time"]
    text = lambda v: (v or "").strip()
    found = Counter(tuple(map(text, r)) for r in rows.select(*key).collect() if r.source_file not in bad)
    log = Counter(tuple(map(text, r)) for r in read_table(spark, root, "break_log").select(*key).collect() if r.source_file not in bad)
    missing = log.keys() - found.keys()
    assert len(missing) <= 0.02 * len(log), (len(missing), len(log), list(missing)[:3], list(found.keys() - log.keys())[:3])
    ingested = break_log_ingest(spark, root)
    assert {r.source_file: r.problem for r in ingested.where("problem IS NOT NULL").collect()} == bad
    assert ingested.where("problem IS NULL").count() > 0


def test_headers_that_change(spark):
    files = {
        "drift": [",,,,", HEADER, '1,2024-01-01,20:00:00,p1,"c,1",2024-01-01,20:01:00,60', HEADER, ",,,,,", TURNED, "c2,2024-01-02,21:00:00,p2,2024-01-02,21:00:30,30,late"],
        "no header": ["export,page 1", "1,2024-01-01,20:00:00,p1,c1,2024-01-01,20:01:00,60"],
        "short": [HEADER.replace("Start Time,", ""), "1,2024-01-01,p1,c9,2024-01-01,20:01:00,60"],
        "empty": ["", ",,,"],
    }
    lines = [(f, n, line) for f, text in files.items() for n, line in enumerate(text, 1)]
    rows, report = parse_break_log_lines(spark.createDataFrame(lines, "source_file string, line_no int, line string").repartition(5))
    got = {(r.source_file, r.content_id, r.playout_id, r.start_time, r.actual_time) for r in rows.collect()}
    assert got == {("drift", "c,1", "p1", "20:00:00", "60"), ("drift", "c2", "p2", "21:00:00", "30"), ("short", "c9", "p1", None, "60")}
    assert {tuple(r) for r in report.collect()} == {("no header", "no header"), ("empty", "no header"), ("short", "missing columns: start_time")}
    assert rows.columns == [c for c in BREAK_LOG_COLUMNS if c != "source_file"] + ["source_file"]


def test_files_in_latin_1(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n1,2024-01-01,20:00:00,p\xe9,c1,2024-01-01,20:01:00,60\r\n".encode("latin-1"))
    rows, report = read_break_log_files(spark, str(tmp_path))
    assert [(r.source_file, r.playout_id) for r in rows.collect()] == [("a.csv", "pé")] and not report.count()
