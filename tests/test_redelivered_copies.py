"""Redelivered copies of rows are collapsed without sorting whole files first."""

from bazaar.sources.tables import once_by


def test_rows_move_to_their_key_before_copies_are_dropped(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 1), (None, 3)], "id string, n int")
    kept = once_by(rows, "id")
    assert {tuple(r) for r in kept.collect()} == {("a", 1), ("b", 2), (None, 3)} and kept.count() == 3
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[1]
