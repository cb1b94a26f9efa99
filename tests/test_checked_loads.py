"""Loads under quality rules: warnings, records set aside with reasons, and runs that stop."""

import gzip
import os

import pytest

from panelforge.sources.feeds import FEEDS
from panelforge.streaming.checked import DIVERT, STOP, WARN, Rule, RuleCount, load_checked, read_rejects, traffic_rules
from panelforge.streaming.ingest import read_bronze

SPEC = FEEDS["desktop_traffic"]


def line(machine, second, day):
    """A made-up visit in the feed's 18 columns."""
    return "\t".join(map(str, [machine, "", "", second, day, *[""] * 13]))


def deliver(root, name, lines):
    folder = f"{root}/in/US/2024/01/8766"
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}.csv.gz", "wt") as file:
        file.write("".join(x + "\n" for x in lines))


LINES = [line(1, 8766 * 86400, 8766), line(2, 8767 * 86400 - 1, 8766), line(3, 8767 * 86400, 8766), line(4, "", 8766),
         line("", 8766 * 86400, 8766), line("", 5, 8766), "too\tshort", line("x", 5, 8766)]


def load(spark, root, rules, **options):
    return load_checked(spark, SPEC, f"{root}/in", f"{root}/bronze", f"{root}/rejects", rules, **options)


def test_warnings_and_diverted_records(spark, scratch):
    deliver(scratch, "one", LINES)
    assert load(spark, scratch, traffic_rules()) == [
        RuleCount("well_formed", DIVERT, 8, 2), RuleCount("machine_known", DIVERT, 6, 2), RuleCount("day_matches", WARN, 6, 3)]
    table = read_bronze(spark, SPEC, f"{scratch}/bronze")
    assert sorted(r.machine_id for r in table.collect()) == [1, 2, 3, 4]
    aside = read_rejects(spark, f"{scratch}/rejects", f"{scratch}/bronze").collect()
    assert {r.record: r.rules for r in aside} == {x: ["machine_known"] for x in LINES[4:6]} | {x: ["well_formed"] for x in LINES[6:]}
    assert all(r.file_path.endswith("/one.csv.gz") for r in aside)

    # Only new files are loaded, and a record tells every diverting rule that it breaks.
    deliver(scratch, "two", LINES[4:6])
    late = Rule("late", "ss2k > 100", DIVERT)
    assert [c.broken for c in load(spark, scratch, [*traffic_rules(), late])] == [0, 2, 1, 1]
    aside = read_rejects(spark, f"{scratch}/rejects", f"{scratch}/bronze").where("file_path LIKE '%two%'")
    assert {r.record: r.rules for r in aside.collect()} == {LINES[4]: ["machine_known"], LINES[5]: ["machine_known", "late"]}
    assert [c.checked for c in load(spark, scratch, traffic_rules())] == [0, 0, 0]


def test_a_stopped_run_leaves_the_table_as_it_was(spark, scratch):
    deliver(scratch, "good", LINES[:2])
    load(spark, scratch, traffic_rules(STOP))
    deliver(scratch, "bad", LINES)
    counts = load(spark, scratch, traffic_rules(STOP))
    assert [(c.checked, c.broken) for c in counts] == [(8, 2), (6, 2), (6, 3)]
    assert read_bronze(spark, SPEC, f"{scratch}/bronze").count() == 2
    load(spark, scratch, traffic_rules(DIVERT))  # takes the file up again
    assert read_bronze(spark, SPEC, f"{scratch}/bronze").count() == 6


def test_rules_for_a_quoted_feed(spark, scratch):
    os.makedirs(f"{scratch}/in")
    spec = FEEDS["browsers"]
    with gzip.open(f"{scratch}/in/browser_lookup_000.txt.gz", "wt") as file:
        file.write("1\tFox\tFox 1\n2\t\tunnamed\n")
    counts = load_checked(spark, spec, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/rejects", [Rule("named", "browser_name IS NOT NULL", DIVERT)])
    assert [(c.checked, c.broken) for c in counts] == [(2, 0), (2, 1)]
    assert read_bronze(spark, spec, f"{scratch}/bronze").count() == 1
    assert "unnamed" in read_rejects(spark, f"{scratch}/rejects", f"{scratch}/bronze").first().record


def test_rules_are_checked_when_declared(spark, scratch):
    with pytest.raises(ValueError):
        Rule("a", "true", "ignore")
    with pytest.raises(ValueError):
        load(spark, scratch, [Rule("a", "true"), Rule("a", "false")])
    with pytest.raises(ValueError):
        load(spark, scratch, [], malformed=WARN)
