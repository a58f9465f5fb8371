"""References written as id and label; all rows are made up for the test."""

import pytest

from cuadra.functions.references import normalize_refs


def test_references_become_ids_and_labels(spark):
    texts = ['[7, "Ana, [S.A.]"]', "[12345678901, \"México\"]", "false", "[]", "[8]", None, "", "no reference", "[7, \"Ana, [S.A.]\"]"]
    df = spark.createDataFrame([(k, t, "false", "x") for k, t in enumerate(texts)], "n int, partner string, journal string, other string")
    out = normalize_refs(df, "partner", "journal")
    assert out.columns == ["n", "partner_id", "partner_label", "journal_id", "journal_label", "other"]
    rows = [(r.partner_id, r.partner_label) for r in out.orderBy("n").collect()]
    assert rows == [(7, "Ana, [S.A.]"), (12345678901, "México"), *[(None, None)] * 2, (8, None), *[(None, None)] * 3, (7, "Ana, [S.A.]")]
    assert out.filter("journal_id is not null or journal_label is not null or other <> 'x'").count() == 0
    assert normalize_refs(df.limit(0), "partner").count() == 0
    with pytest.raises(ValueError):
        normalize_refs(out.withColumnRenamed("other", "partner"), "partner")
