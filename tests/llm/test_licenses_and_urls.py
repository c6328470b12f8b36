"""Licence statements and inheritance, and dated URL lists, on small made-up trees and lists."""

import datetime
from importlib.resources import files as package_files

from ledgerguard.llm.licenses import STATEMENTS, scan_licenses
from ledgerguard.llm.url_filters import filter_urls


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    files = [
        (0, "LICENSE", "Released under the MIT License."), (1, "a/x.txt", "nothing here"), (2, "a/b/LICENSE", "x\nLicensed under CC BY-NC 4.0."),
        (3, "a/b/c/d.txt", None), (4, "a/b/e.txt", "long text\nThis work is licensed under the GNU General Public License, version 3."),
        (5, None, ""), (6, "a/bc/f.txt", "a licence to speak of many other things that no template has"), (7, "a/c/LICENSE", "empty"), (8, "a/c/g", "w " * 50_000),
        (9, "z.txt", "Licensed under the Apache License, Version 2.0."),
    ]
    frame = spark.createDataFrame([(*f, "clash") for f in files], "doc_id long, path string, text string, license string")
    rows = {r.doc_id: (r.own_license, r.license, r.inherited_from) for r in scan_licenses(frame).collect()}
    assert rows == {
        0: ("MIT", "MIT", None), 1: (None, "MIT", ""), 2: ("CC-BY-NC-4.0", "CC-BY-NC-4.0", None), 3: (None, "CC-BY-NC-4.0", "a/b"),
        4: ("GPL-3.0", "GPL-3.0", None), 5: (None, None, None), 6: (None, "MIT", ""), 7: (None, "MIT", ""), 8: (None, "MIT", ""),
        9: ("Apache-2.0", "Apache-2.0", None)}
    assert scan_licenses(frame.limit(0)).count() == 0


def test_titles_texts_and_statements_within_prose_are_found(spark):
    # Files made up for the test around real licence texts.
    texts = package_files("ledgerguard.llm") / "license_texts"
    read = lambda name: (texts / f"{name}.txt").read_text("utf-8")
    prose = "we went down to the river and saw many boats that day "
    body = read("MIT").split("\n", 4)[4]
    cases = [(read(name), name) for name in STATEMENTS] + [
        ("GNU GENERAL PUBLIC LICENSE", "GPL-3.0"), ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", "GPL-2.0"),
        ("BSD 3-Clause License", "BSD-3-Clause"), (prose + "Released under the MIT License " + prose, "MIT"),
        (body, "MIT"), (body + "\n" + "x = compute(y)\nprint(x)\n" + " ".join(f"name{i}" for i in range(3000)), "MIT"),
        ("you can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation; "
         "either version 2 of the License, or (at your option) any later version. " + prose, "GPL-2.0"),
        (prose + "under the terms of the license of the house " + prose, None), (prose + "a driving license and the public domain " + prose, None),
        ("SPDX-License-Identifier: ISC", None), ("SPDX-License-Identifier: MIT", "MIT"), (prose * 2000 + "license", None),
    ]
    frame = spark.createDataFrame([(i, f"{i}.txt", t) for i, (t, _) in enumerate(cases)], "doc_id long, path string, text string")
    rows = {r.doc_id: r.own_license for r in scan_licenses(frame).collect()}
    assert [rows[i] for i in range(len(cases))] == [name for _, name in cases]


def test_entries_count_while_they_are_active(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    events = [("Bad.example", "add", day(3)), ("bad.example", "add", day(4)), ("bad.example", "remove", day(6)), ("bad.example", "add", day(9)),
              ("www.bad.example", "add", day(4)), ("www.bad.example", "remove", day(5)), (None, "add", day(1)), ("good.example", "remove", day(1))]
    events = spark.createDataFrame(events, "host string, action string, at timestamp")
    url = "http://u@www.BAD.example:80/x?y"
    captures = [(n, url, day(n)) for n in range(1, 11)] + [(11, "http://notbad.example/", day(4)), (12, None, day(4)), (13, url, None), (14, "http://good.example", day(2)), (15, url, day(4))]
    rows = {r.page_id: r.matched for r in filter_urls(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), events).collect()}
    own, top = "www.bad.example", "bad.example"
    assert rows == {1: None, 2: None, 3: top, 4: own, 5: top, 6: None, 7: None, 8: None, 9: top, 10: top, 11: None, 12: None, 13: None, 14: None, 15: own}
