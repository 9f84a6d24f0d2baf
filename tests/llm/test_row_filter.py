"""The filter of rows that may have a partner."""

from __future__ import annotations

from sward.llm.row_filter import BITS, with_maybe


def test_partners_are_never_missed(spark):
    docs = spark.range(-3000, 3000).selectExpr("id * 7919 as row", "id as other").union(spark.sql("select null, 0L"))
    partners = {r * 7919 for r in range(-3000, 3000, 17)} | {BITS - 1, 0}
    rows = spark.createDataFrame([(r,) for r in partners] + [(None,)], "row long")
    found = {r["row"]: r["maybe"] for r in with_maybe(docs, rows, "row").collect()}
    assert len(found) == 6001
    same_bit = {p % BITS for p in partners}
    assert found == {r: r is not None and r % BITS in same_bit for r in found}
    assert not with_maybe(docs, rows.limit(0), "row").where("maybe").count()
