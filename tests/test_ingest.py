"""Incremental ingest: new files only, replay after a crash, capped batches, audit columns."""

import gzip
import os
import time

import pytest

from panelforge.sources.feeds import FEEDS
from panelforge.sources.manifest import reads_to_the_end
from panelforge.streaming.ingest import bronze_table, damage_log, ingest, ingest_log, read_bronze, read_quarantine

SPEC = FEEDS["desktop_traffic"]


def line(machine: int, day: int = 8766, title: str = "t") -> str:
    fields = [str(machine), "U", "", "757000000", str(day), "d.example", "h", "/", "p",
              "\\\\N", "\\\\N", "\\\\N", "\\\\N", "text/html", "200", "\\\\N", title, "1"]
    return "\t".join(fields)


def put(root: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")


def load(spark, work, **kw):
    return ingest(spark, SPEC, f"{work}/src", f"{work}/bronze", f"{work}/ck",
                  quarantine=f"{work}/q", **kw)


def test_rerun_loads_only_new_files_and_never_a_rewritten_one(spark, scratch):
    put(f"{scratch}/src", "US/2024/01/8766/a.csv.gz", [line(1)])
    load(spark, scratch)
    assert read_bronze(spark, SPEC, f"{scratch}/bronze").count() == 1
    put(f"{scratch}/src", "US/2024/01/8767/b.csv.gz", [line(2, 8767)])
    load(spark, scratch)
    assert read_bronze(spark, SPEC, f"{scratch}/bronze").count() == 2
    time.sleep(1.1)
    put(f"{scratch}/src", "US/2024/01/8767/b.csv.gz", [line(2, 8767), line(3, 8767)])
    load(spark, scratch)
    bronze = read_bronze(spark, SPEC, f"{scratch}/bronze")
    assert bronze.count() == 2
    row = bronze.where("machine_id = 1").first()
    assert (row["year"], row["month"], row["source_platform"]) == ("2024", "01", "Desktop")
    assert row["sourcing_status"] == "SUCCESS" and row["failure_reason"] == ""
    assert row["ingest_id"].startswith("CS") and len(row["ingest_id"]) == 16


def test_crash_between_writes_is_replayed_without_duplicates(spark, scratch):
    put(f"{scratch}/src", "US/2024/01/8766/a.csv.gz", [line(1), "bad line", line(2)])
    put(f"{scratch}/src", "US/2024/01/8767/b.csv.gz", [line(3, 8767), "x\ty"])

    def crash(batch_id):
        raise RuntimeError("stop")

    with pytest.raises(Exception):
        load(spark, scratch, between_writes=crash)
    load(spark, scratch)
    bronze = read_bronze(spark, SPEC, f"{scratch}/bronze")
    assert sorted(r["machine_id"] for r in bronze.collect()) == [1, 2, 3]
    q = sorted((r["line_no"], r["raw_record"]) for r in read_quarantine(spark, f"{scratch}/q", f"{scratch}/bronze").collect())
    assert q == [(2, "bad line"), (2, "x\ty")]


def test_file_cap_bounds_each_batch_and_loads_everything(spark, scratch):
    for i in range(5):
        put(f"{scratch}/src", f"US/2024/01/{8766 + i}/f{i}.csv.gz", [line(i, 8766 + i), line(10 + i, 8766 + i)])
    stats = load(spark, scratch, max_files=2)
    assert all(s.files <= 2 for s in stats)
    assert sum(s.files for s in stats) == 5 and sum(s.rows_loaded for s in stats) == 10
    with pytest.raises(ValueError):
        load(spark, scratch, max_files=2, max_bytes=100)


def test_load_log_counts_rows_per_file(spark, scratch):
    put(f"{scratch}/src", "US/2024/01/8766/a.csv.gz", [line(1), line(2)])
    put(f"{scratch}/src", "US/2024/01/8766/b.csv.gz", [line(3)])
    load(spark, scratch)
    log = ingest_log(read_bronze(spark, SPEC, f"{scratch}/bronze"))
    assert sorted(r["ingested_record_count"] for r in log.collect()) == [1, 2]


def test_loads_with_checkpoints_of_their_own_share_a_table(spark, scratch):
    put(f"{scratch}/one", "US/2024/01/8766/a.csv.gz", [line(1), "bad line"])
    put(f"{scratch}/two", "US/2024/01/8766/b.csv.gz", [line(2)])
    for name in ("one", "two"):
        ingest(spark, SPEC, f"{scratch}/{name}", f"{scratch}/bronze", f"{scratch}/ck-{name}", quarantine=f"{scratch}/q")
    bronze = read_bronze(spark, SPEC, f"{scratch}/bronze")
    assert sorted(r["machine_id"] for r in bronze.collect()) == [1, 2]
    assert read_quarantine(spark, f"{scratch}/q", f"{scratch}/bronze").count() == 1


@pytest.mark.parametrize("runs", [[["a", "b", "a_resend"]], [["a"], ["b", "a_resend"]], [["a_resend", "b"], ["a"]], [["a"], ["b"], ["a_resend"], []]])
def test_file_delivered_again_replaces_the_first_delivery(spark, scratch, runs):
    # Searches made up for the test; the second delivery lacks search 2 and corrects search 1.
    record = lambda search, phrase: "\t".join([str(search), phrase, *[""] * 10, "5", *[""] * 9])
    days = {"a": [record(1, "old"), record(2, "gone"), "bad"], "b": [record(3, "kept"), record(3, "kept")], "a_resend": [record(1, "new")]}
    spec = FEEDS["searches"]
    for names in runs:
        for name in names:
            put(f"{scratch}/src", f"x.y_{name}.txt.gz", days[name])
        ingest(spark, spec, f"{scratch}/src", f"{scratch}/bronze", f"{scratch}/ck", quarantine=f"{scratch}/q", resend_suffix="_resend")
    bronze = read_bronze(spark, spec, f"{scratch}/bronze")
    assert sorted((r.search_id, r.search_phrase, os.path.basename(r.file_path)) for r in bronze.collect()) == [
        (1, "new", "x.y_a_resend.txt.gz"), (3, "kept", "x.y_b.txt.gz"), (3, "kept", "x.y_b.txt.gz")]


def test_single_file_is_loaded(spark, scratch):
    # A session made up for the test.
    put(f"{scratch}/src", "mobile_day_session_1.txt.gz", ["\t".join(["289", "7", "1", "iOS", "App", "8766", *[""] * 6])])
    put(f"{scratch}/src", "mobile_day_session_2.txt.gz", ["\t".join(["289", "8", "1", "iOS", "App", "8766", *[""] * 6])])
    spec = FEEDS["mobile_sessions"]
    ingest(spark, spec, f"{scratch}/src/mobile_day_session_1.txt.gz", f"{scratch}/bronze", f"{scratch}/ck")
    assert [r.session_id for r in read_bronze(spark, spec, f"{scratch}/bronze").collect()] == [7]


def test_damaged_file_waits_until_it_is_whole(spark, scratch):
    # Visits made up for the test; the second file first arrives cut short.
    put(f"{scratch}/src", "US/2024/01/8766/a.csv.gz", [line(1)])
    put(f"{scratch}/src", "US/2024/01/8766/b c.csv.gz", [line(i) for i in range(2, 3000)] + ["bad"])
    path = f"{scratch}/src/US/2024/01/8766/b c.csv.gz"
    with open(path, "rb") as file:
        whole = file.read()
    with open(path, "wb") as file:
        file.write(whole[:len(whole) // 2])
    counts = []
    for content in (None, None, whole, None):
        if content:
            with open(path, "wb") as file:
                file.write(content)
        load(spark, scratch, check_files=True)
        log = damage_log(bronze_table(spark, SPEC, f"{scratch}/bronze")).collect()
        counts.append((read_bronze(spark, SPEC, f"{scratch}/bronze").count(), len(log), log[0].repaired_at is not None))
    assert counts == [(1, 1, False), (1, 1, False), (2999, 1, True), (2999, 1, True)]
    assert read_quarantine(spark, f"{scratch}/q", f"{scratch}/bronze").count() == 1


def test_gzip_files_with_several_parts_are_whole():
    parts = gzip.compress(b"a" * 5_000_000) + gzip.compress(b"b")
    assert reads_to_the_end(parts) and not reads_to_the_end(parts[:-1]) and not reads_to_the_end(parts + b"x") and not reads_to_the_end(b"")
