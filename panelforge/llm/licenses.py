"""Recognise texts that are a known licence, by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't
change what a licence says, so they are taken out before a text is digested.
Whole texts are compared: a licence with a changed or added sentence is another.
The full texts of longer licences are in the folder ``license_texts``.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licences are compared without regard to, as pairs of equal words.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "noncommercial": "non commercial", "noninfringement": "non infringement", "organisation": "organization",
    "authorised": "authorized", "favour": "favor", "fulfil": "fulfill", "judgement": "judgment",
    "acknowledgement": "acknowledgment", "copyright owner": "copyright holder", "per cent": "percent",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
# Names that notices give licences, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "BSD 3-Clause \"New\" or \"Revised\" License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "Creative Commons Zero v1.0 Universal"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", "2.0 3.0"), ("AGPL", "GNU Affero General Public License", "3.0"),
                                 ("LGPL", "GNU Lesser General Public License", "2.1 3.0"), ("GFDL", "GNU Free Documentation License", "1.3")):
    for _version in _versions.split():
        _names = [f"{x}{between}{number}" for x in (_long, f"GNU {_short}", _short)
                  for between in (" ", " v", ", version ") for number in {_version, _version.removesuffix(".0")}]
        NAMES[f"{_short}-{_version}-only"] = _names + [x + " only" for x in _names] + [f"{_short}v{_version.removesuffix('.0')}"]
        NAMES[f"{_short}-{_version}-or-later"] = [x + later for x in _names for later in (" or later", " or any later version")]
for _code, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NAMES[f"CC-{_code}-4.0"] = [x + end for x in (f"CC {_code} 4.0", f"Creative Commons {_long} 4.0", f"Creative Commons {_long} 4.0 International")
                                for end in ("", " License")]
    NAMES[f"CC-{_code}-3.0"] = [x + end for x in (f"CC {_code} 3.0", f"Creative Commons {_long} 3.0", f"Creative Commons {_long} 3.0 Unported")
                                for end in ("", " License")]
SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ", "This document is "]
OPENINGS = ["licensed under ", "released under ", "distributed under "]

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _full_texts() -> list[tuple[str, str]]:
    """Whole licences, also without the appendix on how to apply them, and with usual titles."""
    found = [("MIT", _MIT), ("ISC", _ISC)]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text("utf-8")
        terms = re.match(r"(?s).*END OF TERMS AND CONDITIONS", text)
        for version in [text] + ([terms[0], terms[0].removesuffix("END OF TERMS AND CONDITIONS")] if terms else []):
            found.append((path.stem, version))
    for name, text in found[:]:
        if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
            bodies = dict.fromkeys([text, re.sub(r"(?m)^\s*\d\. ", "", text)])
            titles = ["", *NAMES[name], *(f"The {x}" for x in NAMES[name]), f"The {name} License ({name})"]
            found += [(name, f"{title}\n{rights}\n{body}") for body in bodies for title in titles for rights in ("", "All rights reserved.")]
    return found


def _notices() -> list[tuple[str, str]]:
    """Lines and paragraphs that put a work under a licence."""
    found = [("Apache-2.0", _APACHE_NOTICE), ("Apache-2.0", _APACHE_NOTICE.split("\n")[0]), ("MPL-2.0", _MPL_NOTICE)]
    for name, spoken in NAMES.items():
        found.append((name, f"SPDX-License-Identifier: {name}"))
        found += [(name, subject + opening + article + x) for x in spoken for subject in SUBJECTS for opening in OPENINGS
                  for article in ("", "a " if name.startswith("CC") else "the ", "the terms of the ")]
    return found


# Known licences, and the notices that stand for one, by SPDX identifier.
KNOWN = _full_texts() + _notices()


# A copyright notice: the word or sign, a year or its placeholder, and the holder up to the end of the line or sentence or to
# the words that usually follow.  A full stop behind an initial or a kind of company doesn't end it.
_NOTICE = (r"(?:copyright\s*(?:\(c\)|©)?|\(c\)|©)[\s,:]*(?:(?:19|20)\d\d|[<\[{(]\s*(?:yyyy|years?|dates?)\b)"
           r"(?:[^\n.]|\.(?!\s|$)|(?<=\b(?:inc|ltd|co|corp|llc|[a-z]))\.)*?"
           r"(?=\n|$|\.\s|all rights reserved|everyone is permitted|permission (?:is|to)\b|redistribution and use|licen[sc]ed under|this (?:program|library|software) )")
# Addresses of the Free Software Foundation in its licences over the years.
_ANY_ADDRESS = (r"(?:51\s+franklin\s+st(?:reet)?,\s+fifth\s+floor,\s+boston|59\s+temple\s+place,?\s+(?:-\s+)?suite\s+330,\s+boston|"
                r"675\s+mass\s+ave,\s+cambridge),?\s+ma\s+\d{5}(?:-\d{4})?,?(?:\s+usa)?")


def canonical(text: Column) -> Column:
    """A text without what makes no difference between licences; null if nothing is left.

    How its paragraphs are broken into lines makes none.
    """
    text = F.regexp_replace(F.regexp_replace(F.lower(text), _ANY_ADDRESS, ""), _NOTICE, "")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.nullif(F.trim(text), F.lit(""))


def digest(text: Column) -> Column:
    """SHA-256 digest of a text's canonical form."""
    return F.sha2(canonical(text), 256)


def find_licenses(texts: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with column ``license``: the name in ``known`` (name, text) of a licence that is the whole text.

    Null for other texts, also null and empty ones.  Of equal licences in
    ``known``, the first name by the alphabet counts.  A column ``license`` that
    ``texts`` already has is replaced; repeated rows stay.
    """
    digests = known.select("name", digest(F.col("text")).alias("digest")).where("digest is not null").groupBy("digest").agg(
        F.min("name").alias("license"))
    rows = texts.select(F.struct("*").alias("row"), digest(F.col(text)).alias("digest"))
    return rows.join(digests, "digest", "left").select(*[F.col("row")[x].alias(x) for x in texts.columns if x != "license"], "license")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences among ``documents``: whole documents, and single lines taken as texts of their own.

    Returns ``doc_id``, ``license`` (null if the document is not one) and
    ``line_licenses`` (sorted names).
    """
    known = spark.createDataFrame(KNOWN, "name string, text string")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    lines = documents.select(F.xxhash64("text").alias("code"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    found = find_licenses(lines, known, "line").where("license is not null").groupBy("code").agg(
        F.array_sort(F.collect_set("license")).alias("line_licenses"))
    return (find_licenses(documents.withColumn("code", F.xxhash64("text")), known).drop("text").join(found, "code", "left")
            .select("doc_id", "license", F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses")))
