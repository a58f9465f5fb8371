"""Licenses with similar notices get their own label, or none."""

from cuadra.llm.license_scan import license_scan

NOTICES = {
    "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Released under the GPL License": "gpl", "it was released under the new license": "", "Released under the MIT License": "mit",
    "Licensed under the Mozilla Public License, Version 2.0": "mpl-2", "Licensed under the Apache License,\nVersion 2.0": "apache-2",
    "This work is licensed under the GNU Lesser General Public License, version 3": "", "": "",
}


def test_similar_notices_keep_their_own_label(spark):
    texts = [*NOTICES, *(f"Some words of a page come first. {t}\nAnd others follow it here." for t in NOTICES), None]
    got = {r.doc_id: r.labels for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate([*NOTICES.values(), *NOTICES.values(), ""]))
    assert license_scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
