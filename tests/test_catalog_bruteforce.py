"""Search and browse against plain-Python brute force over every logged
request: each term or request is matched against every product."""

import math
import os
import re
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote_plus

import pytest

from bazaar.plans import reads
from tests import models as M


def like(pattern: str) -> re.Pattern:
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"(?s).*{body}.*")


def first_param(query, name):
    if query is None:
        return None
    for pair in query.split("&"):
        key, _, value = pair.partition("=")
        if unquote_plus(key) == name:
            value = unquote_plus(value)
            return value or None
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _catalog(root):
    cats = {c["id"]: c for c in M.rows(root, "categories")}
    prods = [p for p in M.rows(root, "products") if p["is_visible"]]
    return cats, prods


def test_search_brute_force(spark, root):
    cats, prods = _catalog(root)
    terms = {first_param(r["query"], "query") for r in M.of(M.requests(root), "GET", "/products/search")}
    expected = {}
    for term in terms - {None}:
        rx = like(term.lower())
        hits = []
        for p in prods:
            cat = cats.get(p["category_id"], {}).get("name")
            texts = [t for t in (p["name"], p["description"], cat) if t is not None]
            if any(rx.fullmatch(t.lower()) for t in texts) or term in (p["keywords"] or []):
                hits.append(p)
        hits.sort(key=lambda p: p["id"])
        hits.sort(key=lambda p: p["created_at"], reverse=True)
        hits.sort(key=lambda p: not p["is_bestseller"])
        for rank, p in enumerate(hits[:20], start=1):
            expected[(term, rank)] = p["id"]
    got = {(r.term, r.rank): r.product_id for r in reads.search_products_job(spark, root).collect()}
    assert got == expected


def _money(text):
    try:
        return Decimal(text)
    except (InvalidOperation, TypeError):
        return None


def test_browse_brute_force(spark, root):
    cats, prods = _catalog(root)
    wl = {}
    for w in M.rows(root, "wishlists"):
        wl[w["product_id"]] = wl.get(w["product_id"], 0) + 1
    expected = {}
    totals = {}
    for r in M.of(M.requests(root), "GET", "/products/products"):
        q = {k: first_param(r["query"], k) for k in
             ("category", "q", "min_price", "max_price", "sort", "page", "per_page")}
        page = q["page"] or "1"
        size = q["per_page"] or "20"
        if not (page.isdigit() and size.isdigit()) or int(page) < 1 or int(size) < 1 \
                or int(page) >= 2**31 or int(size) >= 2**31:
            continue
        page, size = int(page), int(size)
        rows = []
        for p in prods:
            slug = cats.get(p["category_id"], {}).get("slug")
            if q["category"] is not None and slug not in q["category"].split(","):
                continue
            if q["q"] is not None:
                rx = like(q["q"].lower())
                text = any(t is not None and rx.fullmatch(t.lower()) for t in (p["name"], p["description"]))
                if not text and f"%{q['q']}%" not in (p["keywords"] or []):
                    continue
            lo, hi = q["min_price"], q["max_price"]
            if lo is not None and (p["sale_price"] is None or _money(lo) is None or p["sale_price"] < _money(lo)):
                continue
            if hi is not None and (p["sale_price"] is None or _money(hi) is None or p["sale_price"] > _money(hi)):
                continue
            rows.append(p)
        rows.sort(key=lambda p: p["id"])
        sort = q["sort"]
        if sort == "price-low":
            rows.sort(key=lambda p: p["price"])
        elif sort == "price-high":
            rows.sort(key=lambda p: p["price"], reverse=True)
        elif sort == "bestseller":
            rows.sort(key=lambda p: (p["is_bestseller"], p["created_at"]), reverse=True)
        elif sort == "most-wishlisted":
            rows.sort(key=lambda p: wl.get(p["id"], 0), reverse=True)
        else:
            rows.sort(key=lambda p: p["created_at"], reverse=True)
        totals[r["seq"]] = (len(rows), math.ceil(len(rows) / size))
        for pos in range((page - 1) * size + 1, min(page * size, len(rows)) + 1):
            expected[(r["seq"], pos)] = rows[pos - 1]["id"]
    got = {(r.seq, r.position): r.product_id for r in reads.browse_products_job(spark, root).collect()}
    assert got == expected
    got_totals = {r.seq: (r.total, r.total_pages)
                  for r in reads.browse_page_totals_job(spark, root).collect()}
    assert got_totals == totals
