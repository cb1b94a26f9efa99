from pathlib import Path

from panelforge.llm import licenses
from panelforge.llm.licenses import KNOWN, document_licenses, find_licenses


def test_equal_licences_are_found_and_others_not(spark):
    mit = KNOWN[0][1]
    texts = [f"Copyright (c) 2020 Some One\n\n{mit}", mit.upper().replace("\n", "  "), f"© 1999 X\n{mit.replace('sublicense', 'sub-license')}",
             mit.replace("free of charge", "for a fee"), mit + " And more.", "", None, "...", "licenced under the Apache Licence version 2.0"]
    known = spark.createDataFrame(KNOWN + [("Z", mit), ("empty", "")], "name string, text string")
    rows = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "license_id int, text string, digest int")
    got = {r.license_id: r.license for r in find_licenses(rows, known).collect()}
    assert [got[i] for i in range(len(texts))] == ["MIT"] * 3 + [None] * 5 + ["Apache-2.0"]


def test_lines_of_documents(spark, scratch):
    rows = [(1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (1, "no")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r.doc_id, r.license or "", r.line_licenses) for r in document_licenses(spark, scratch).collect())
    assert got == [(1, "", []), (1, "", ["MIT"]), (2, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), (3, "", [])]


def test_common_licences_and_notices(spark):
    full = {x.stem: x.read_text("utf-8") for x in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"} <= set(full)
    # Notices made up for the test.
    notices = {"This project is licensed under the BSD 3-Clause License.": "BSD-3-Clause", "Released under the Apache License 2.0": "Apache-2.0",
               "This program is distributed under the terms of the GNU General Public License v2.0 or later.": "GPL-2.0-or-later",
               "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "This document is released under CC BY-SA 4.0.": "CC-BY-SA-4.0",
               "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
               "Copyright (c) 2021, Some One\nAll rights reserved.\n\n" + full["BSD-2-Clause"]: "BSD-2-Clause",
               full["GPL-3.0-only"].partition("How to Apply")[0]: "GPL-3.0-only", "Licensed under the Apple Licence 2.0": None}
    want = [(x, name) for name, x in full.items()] + list(notices.items())
    rows = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(want)], "number int, text string")
    got = {r.number: r.license for r in find_licenses(rows, spark.createDataFrame(KNOWN, "name string, text string")).collect()}
    assert [got[i] for i in range(len(want))] == [name for _, name in want]


def test_line_breaks_make_no_difference_and_changed_terms_do(spark):
    full = {x.stem: x.read_text("utf-8") for x in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    joined = [(name, "\n\n".join(" ".join(part.split()) for part in text.split("\n\n"))) for name, text in full.items()]
    apache, gpl = full["Apache-2.0"], full["GPL-3.0-only"]
    assert "(c) You must retain" in apache
    # Licences changed for the test.
    changed = [apache.replace("(c) You must retain", "(c) You may drop"), gpl.replace("Copyright (C) 2007", "Nobody may use this. Copyright (C) 2007"),
               licenses.KNOWN[0][1] + " Copyright 2020 Some One. You must pay for it.", "Copyright 2020 J. Doe, Inc.\nYou must pay.\n" + licenses.KNOWN[0][1]]
    rows = spark.createDataFrame([*joined, *((None, x) for x in changed)], "want string, text string")
    got = find_licenses(rows, spark.createDataFrame(KNOWN, "name string, text string")).select("want", "license").collect()
    assert [tuple(r) for r in got if r.want != r.license] == [] and len(got) == len(joined) + 4
