import textwrap

from factorlab.llm.licenses import END, ISC_TEXT, MIT_TEXT, TEXTS, scan_licenses

from tests.llm.data import docs


def test_notices_and_whole_texts(spark):
    texts = [
        "intro\nreleased under the  MIT  licence\nmore",
        "MIT License\n\nCopyright (c) 2001 Someone Made Up\n\n" + MIT_TEXT.lower().replace("sublicense", "sub-license"),
        MIT_TEXT + " And one condition more.",
        "See the MIT License for details.",
        "SPDX-License-Identifier: Apache-2.0",
        "This work is licensed under the GNU General Public License, Version 3.",
        None,
        "",
    ]
    got = {(r["doc_id"], r["line"], r["license"]) for r in scan_licenses(docs(spark, texts)).collect()}
    assert got == {(0, 1, "MIT"), (1, None, "MIT"), (1, 0, "MIT"), (4, 0, "Apache-2.0"), (5, 0, "GPL-3.0-only")}


def test_line_breaks_make_no_difference(spark):
    known = [(spdx, width, text) for spdx, text in (("MIT", MIT_TEXT), ("ISC", ISC_TEXT)) for width in range(30, 121)]
    # The holder is made up.
    texts = ["Copyright (c) 2001, Someone Made Up\n\n" + textwrap.fill(text, width) for _, width, text in known]
    assert any(line.lower().startswith("copyright notice") for t in texts for line in t.split("\n"))
    got = {r["doc_id"]: r["license"] for r in scan_licenses(docs(spark, texts)).collect()}
    assert got == {i: spdx for i, (spdx, _, _) in enumerate(known)}


def test_whole_texts_headers_and_usual_titles(spark):
    # The holders are made up.
    owner = "Copyright (c) 2001, Someone Made Up\nAll rights reserved.\n\n"
    apache = TEXTS["Apache-2.0"]
    header = apache[apache.index("Licensed under the Apache") :].strip()
    texts = [*(owner + t for t in TEXTS.values()), *(t.split(END)[0] for t in TEXTS.values()), "The MIT License (MIT)\n\n" + owner + MIT_TEXT, owner + header]
    got = {(r["doc_id"], r["license"]) for r in scan_licenses(docs(spark, texts)).where("line is null").collect()}
    assert got == set(enumerate([*TEXTS, *TEXTS, "MIT", "Apache-2.0"]))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0"} <= set(TEXTS)
    line = scan_licenses(docs(spark, ["a\nThis project is licensed under the MIT License\nb"])).collect()
    assert [tuple(r) for r in line] == [(0, 1, "MIT")]
