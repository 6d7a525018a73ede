"""CSV landing: files written here by hand, read back with the declared schema."""

import csv
import datetime as dt

from tidemark.sources.landing import read_landing

COLUMNS = ["order_id", "customer_id", "order_ts", "payload", "_source_file", "_ingested_at", "store_code"]

# Made-up feed rows with padding, embedded quotes, commas, a newline and non-ASCII text.
OLD = [
    [" 1 ", "7", "2024-01-01 00:00:00", '{"note": "say \\"hi\\", then leave"}', "a.csv", "2024-01-01 01:00:00.000000"],
    ["2", "", "bad", '{"channel": ', "a.csv", "2024-01-01 02:00:00.500000"],
]
NEW = [
    ["3", "8", "2025-01-02 00:00:00", '{"gift_note": "Łódź,\nÅrhus"}', "b.csv", "2025-01-02 01:00:00.000000", "S01"],
    ["3", "8", "2025-01-02 00:00:00", '{"gift_note": "Łódź,\nÅrhus"}', "b.csv", "2025-01-02 01:00:00.000000", " "],
]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_ALL)
        w.writerow(header)
        w.writerows(rows)


def test_landing_round_trip_with_appended_column(spark, tmp_path):
    (tmp_path / "dt=1").mkdir()
    (tmp_path / "dt=2").mkdir()
    write(tmp_path / "dt=1" / "a.csv", COLUMNS[:-1], OLD)
    write(tmp_path / "dt=2" / "b.csv", COLUMNS, NEW)
    got = read_landing(spark, str(tmp_path), COLUMNS).collect()
    assert len(got) == 4
    want = sorted(tuple(None if v == "" else v for v in (r + [None])[:7]) for r in OLD + NEW)
    as_text = sorted(tuple(
        (v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else v) for v in r) for r in got)
    assert as_text == want
