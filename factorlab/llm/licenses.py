"""Licence notices found by the digest of their canonical text."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence texts and notices by SPDX identifier. Only their words count: case, punctuation,
# spacing, copyright lines and the spellings below make no difference.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
TEXTS = {"MIT": MIT_TEXT, "ISC": ISC_TEXT} | {p.stem: p.read_text("utf-8") for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
LEADS = [
    "", "The", "Licensed under", "Licensed under the", "Released under", "Released under the", "Distributed under the",
    "This work is licensed under", "This work is licensed under the", "This software is released under the",
    "This project is licensed under", "This project is licensed under the", "This software is licensed under", "This software is licensed under the",
]
# Where the terms of a text end and advice on their use follows, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"
# Headers for source files, as that advice words them: their first and last words.
HEADERS = [
    ("Apache-2.0", "Apache-2.0", "Licensed under the Apache", "limitations under the License."),
    ("GPL-2.0-or-later", "GPL-2.0-only", "This program is free software;", "MA 02110-1301 USA."),
    ("GPL-3.0-or-later", "GPL-3.0-only", "This program is free software:", "<https://www.gnu.org/licenses/>."),
    ("MPL-2.0", "MPL-2.0", "This Source Code Form is subject", "http://mozilla.org/MPL/2.0/."),
]


def whole_texts() -> list[tuple[str, str]]:
    """Each text with and without a title and what follows its terms, and the headers for source files."""
    out = []
    for spdx, text in TEXTS.items():
        terms = text.split(END)[0]
        for body in dict.fromkeys([text, terms, terms + END if END in text else text]):
            out += [(spdx, body), *((spdx, f"{the}{name}\n{body}") for name in NAMES[spdx] for the in ("", "The "))]
    for spdx, source, first, last in HEADERS:
        text = TEXTS[source]
        start = text.rindex(first)
        out.append((spdx, text[start : text.index(last, start) + len(last)]))
    return out



KNOWN = [
    *whole_texts(),
    *((spdx, f"{lead} {name}") for spdx, names in NAMES.items() for name in names for lead in LEADS),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES),
]

# Spellings that count as the same.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "copyright owner": "copyright holder", "version ": "v", "https ": "http "}

# A line that states whose copyright it is, unlike one of licence wording that begins with the word.
STATEMENT = r"(?m)^\W*(?:copyright\W*(?:\(c\)|©|\d{4})|\(c\)\W*\d{4}|©|all rights reserved\W*$)[^\n]*$"


def canonical(text: Column) -> Column:
    """The words of a text without case, punctuation, copyright lines and variant spellings."""
    out = F.regexp_replace(F.lower(text), STATEMENT, "")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(usual))
    return out


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Find documents that are a known licence, or hold a known text as a line of their own.

    The whole text and each of its lines are brought to canonical form, and the digest of the whole
    form is joined to those of ``known``, given as ``(identifier, text)``. There is no partial match.

    Returns ``doc_id, line, license``, a row for each find: ``line`` counts from 0 and is null where
    a text of several lines matches as a whole. Null texts hold nothing, repeated rows are scanned each
    on their own, a null ``doc_id`` stays null, and an empty table gives no rows. ``known`` is a list in
    memory, so its digests reach every task and documents are not shuffled.
    """
    form = canonical(F.col("text"))
    table = docs.sparkSession.createDataFrame(known, "license string, text string")
    digests = table.where(form != "").groupBy(F.sha2(form, 256).alias("digest")).agg(F.min("license").alias("license"))
    lines = F.split("text", "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.concat(F.array(F.lit("")), lines))
    parts = docs.where("text is not null").select("doc_id", F.posexplode(units).alias("line", "text"))
    return (
        parts.select("doc_id", F.when(F.col("line") > 0, F.col("line") - 1).alias("line"), F.sha2(form, 256).alias("digest"))
        .join(F.broadcast(digests), "digest")
        .select("doc_id", "line", "license")
    )
