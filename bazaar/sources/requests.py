"""The shop's HTTP request log as typed request rows.

``parse_request_log`` turns each raw record (path, query string, JSON body)
into a row with the matched route template, its path parameters and the body
parsed once into VARIANT.  Every change or lookup job in the package starts
from these rows, filtered to its route.  Redelivered records (same ``seq``)
are collapsed here, once, so no job counts a request twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json as J

# Route templates of the shop's API; ":a" and ":b" match one non-empty path
# segment, and a literal segment wins over a parameter.
ROUTES = [
    "/products/search", "/products/products", "/products/products/:a", "/products/id/:a",
    "/products/images/:a", "/products/images/:a/:b", "/products/notify-me",
    "/api/categories", "/api/categories/:a", "/blogs", "/blogs/:a",
    "/api/auth/register", "/api/auth/profile", "/api/auth/me",
    "/profile/addresses", "/profile/addresses/:a", "/store/wishlist", "/store/wishlist/:a",
    "/store/cart", "/store/cart/:a", "/store/orders", "/store/orders/:a",
    "/store/admin/dashboard", "/store/admin/orders", "/store/admin/orders/manual",
    "/store/admin/orders/:a", "/store/admin/manual-order", "/extras/newsletter",
]

UNKNOWN = "UNKNOWN"


def _precedence(template: str) -> tuple:
    segs = template.strip("/").split("/")
    return (len(segs), tuple(1 if s.startswith(":") else 0 for s in segs))


def _pattern(template: str) -> str:
    segs = template.strip("/").split("/")
    parts = ["([^/]+)" if s.startswith(":") else s.replace(".", r"\.").replace("-", r"\-")
             for s in segs]
    return "^/" + "/".join(parts) + "$"


def _route_match(path: Column) -> tuple[Column, Column, Column]:
    """(route, param_a, param_b) for a path column, trying templates so that a
    literal segment is preferred to a parameter at the first difference."""
    route = F.lit(UNKNOWN)
    param_a = F.lit(None).cast("string")
    param_b = F.lit(None).cast("string")
    for template in sorted(ROUTES, key=_precedence, reverse=True):
        pattern = _pattern(template)
        n_params = template.count(":")
        hit = path.rlike(pattern)
        route = F.when(hit, F.lit(template)).otherwise(route)
        if n_params >= 1:
            param_a = F.when(hit, F.regexp_extract(path, pattern, 1)).otherwise(param_a)
        else:
            param_a = F.when(hit, F.lit(None).cast("string")).otherwise(param_a)
        if n_params >= 2:
            param_b = F.when(hit, F.regexp_extract(path, pattern, 2)).otherwise(param_b)
        else:
            param_b = F.when(hit, F.lit(None).cast("string")).otherwise(param_b)
    return F.coalesce(route, F.lit(UNKNOWN)), param_a, param_b


def parse_requests(log: DataFrame) -> DataFrame:
    """One typed row per distinct seq, keeping the parsed body as ``doc``.

    Columns: seq, request_ts, method, path, query, user_id, body, route,
    param_a, param_b, doc (VARIANT), body_status (NONE, OK or MALFORMED).
    """
    once = log.dropDuplicates(["seq"])
    route, param_a, param_b = _route_match(F.col("path"))
    doc = J.parse_body("body")
    return (once
            .withColumn("route", route)
            .withColumn("param_a", param_a)
            .withColumn("param_b", param_b)
            .withColumn("doc", doc)
            .withColumn("body_status",
                        F.when(F.col("body").isNull(), "NONE")
                        .when(J.is_object("doc"), "OK")
                        .otherwise("MALFORMED")))


def parse_request_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed request rows and the quarantine of unreadable bodies.

    Returns (requests, quarantine): requests has seq, request_ts, method,
    route, param_a, param_b, user_id and body_status; quarantine holds seq,
    path and raw body of every MALFORMED request.
    """
    parsed = parse_requests(log)
    rows = parsed.select("seq", "request_ts", "method", "route", "param_a", "param_b",
                         "user_id", "body_status")
    quarantine = parsed.filter(F.col("body_status") == "MALFORMED").select("seq", "path", "body")
    return rows, quarantine


def route_requests(parsed: DataFrame, method: str, route: str) -> DataFrame:
    """The parsed requests of one method and route template."""
    return parsed.filter((F.col("method") == method) & (F.col("route") == route))


def form_param(query: Column | str, name: str) -> Column:
    """First value of a form-encoded query parameter, decoded (``+`` is a
    space); null when absent or when that first value is empty."""
    q = F.col(query) if isinstance(query, str) else query
    pairs = F.split(q, "&")

    def decode(x: Column) -> Column:
        return F.coalesce(F.try_url_decode(x), x)

    named = F.filter(pairs, lambda p: decode(F.substring_index(p, "=", 1)) == F.lit(name))
    first = F.get(named, 0)
    value = decode(F.regexp_extract(first, r"(?s)^[^=]*=(.*)$", 1))
    return F.when(first.isNotNull() & (F.length(value) > 0), value)
