"""Licence notices: relatives are told apart, and every notice keeps its place.

The texts around the notices are made up for the tests.
"""

from __future__ import annotations

import pytest

from shopsight.llm import licenses

GNU = "under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or any later version."


@pytest.mark.parametrize(("notice", "labels"), [
    (GNU.format("General Public License", 2), ["gpl-2"]),
    (GNU.format("General Public License", 3), ["gpl-3"]),
    (GNU.format("Lesser General Public License", 2.1), ["lgpl-2.1"]),
    (GNU.format("Affero General Public License", 3), ["agpl-3"]),
    ("This work is licensed under the GNU General Public License, version 2", ["gpl-2"]),
    ("This is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["cc-by-sa"]),
    ("This is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["cc-by-nc"]),
    ("This is licensed under a Creative Commons Attribution 4.0 International License.", ["cc-by"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("Licensed under the Apache License, Version 2.0", ["apache-2"]),
])
def test_related_licences_are_told_apart(notice, labels):
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    spans = scanner.scan(f"Some words before it. {notice} And some after it.")[-1]
    assert [s[0] for s in spans] == labels


def test_each_notice_keeps_its_place(spark):
    two = f"one two {licenses.TEMPLATES[0][-1]} {'other ' * 50} {GNU.format('General Public License', 2)}"
    docs = spark.createDataFrame([(1, two), (2, None), (3, ""), (4, two)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    size = len(licenses.license_words(licenses.TEMPLATES[0][-1]))
    mit, gpl = rows[1].spans
    assert (mit.label, mit.first_word, mit.last_word, mit.score) == ("mit", 2, 1 + size, 1.0)
    assert (gpl.label, gpl.first_word) == ("gpl-2", 2 + size + 50)
    assert rows[1].labels == "gpl-2,mit" and rows[4].spans == rows[1].spans
    assert rows[2].spans == rows[3].spans == []
    assert licenses.scan_licenses(docs.filter("doc_id > 9")).count() == 0
