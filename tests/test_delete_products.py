"""Deleted products and what hangs on them."""

import datetime as dt

from bazaar.operators.merges import delete_products
from bazaar.sources.requests import parse_requests
from bazaar.sources.tables import SCHEMAS


def test_removed_rows_are_counted_in_one_pass(spark):
    """The joins of one table's count must not be repeated for each of the others."""
    at = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame([(i, at, "DELETE", f"/products/products/{p}", None, None, None) for i, p in enumerate(["a", "a", "b", "c", "d"])],
                                SCHEMAS["request_log"])

    def rows(*pairs):
        return spark.createDataFrame([*pairs], "id string, product_id string")

    outcomes, after = delete_products(
        parse_requests(log), spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), rows(("1", "a"), ("2", "a"), ("3", "b")),
        rows(("1", "b"), ("1", None)), rows(("1", "a"), ("1", "a"), (None, "a"), ("2", "c")), rows(("1", "c")), rows(("1", "b")))
    none = [None] * 4
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (0, "a", "DELETED", 2, 0, 1, 0), (1, "a", "NOT_FOUND", *none), (2, "b", "BLOCKED", *none),
        (3, "c", "DELETED", 0, 0, 1, 1), (4, "d", "NOT_FOUND", *none)]
    assert [r.id for r in after["product_images"].collect()] == ["3"]
    # One join for each of the four tables, and one to the outcomes.
    assert outcomes._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 5
