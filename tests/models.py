"""One-request-at-a-time models of the change jobs, in plain Python.

They read the same exports, walk the request log in seq order exactly as the
shop would, and give the expected rows the Spark jobs are compared with.
They are deliberately naive: small inputs only.
"""

from __future__ import annotations

import decimal
import json
import re

import duckdb

from bazaar.sources.tables import ORDER_STATUSES, PAYMENT_METHODS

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


def rows(root: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def match(path: str):
    segs = path.split("/")[1:] if path.startswith("/") else None
    if segs is None:
        return "UNKNOWN", None, None
    best = None
    for t in ROUTES:
        tsegs = t.split("/")[1:]
        if len(tsegs) != len(segs):
            continue
        params = []
        ok = True
        for ts, s in zip(tsegs, segs):
            if ts.startswith(":"):
                if s == "":
                    ok = False
                    break
                params.append(s)
            elif ts != s:
                ok = False
                break
        if ok:
            key = tuple(1 if x.startswith(":") else 0 for x in tsegs)
            if best is None or key < best[0]:
                best = (key, t, params)
    if best is None:
        return "UNKNOWN", None, None
    params = best[2] + [None, None]
    return best[1], params[0], params[1]


class Req(dict):
    @property
    def doc(self):
        return self["_doc"]


def requests(root: str) -> list[Req]:
    seen = {}
    for r in rows(root, "request_log"):
        seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = Req(seen[seq])
        r["route"], r["a"], r["b"] = match(r["path"])
        doc = None
        if r["body"] is not None:
            try:
                doc = json.loads(r["body"], parse_float=decimal.Decimal)
            except ValueError:
                doc = None
        r["_doc"] = doc
        r["is_object"] = isinstance(doc, dict)
        r["bad_body"] = (r["body"] is not None and not r["is_object"]) or (
            r["body"] is None and r["method"] in ("POST", "PUT"))
        out.append(r)
    return out


def of(reqs, method, route):
    return [r for r in reqs if r["method"] == method and r["route"] == route]


def js_str(d, k):
    v = d.get(k) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def js_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, decimal.Decimal) and v == v.to_integral_value():
        iv = int(v)
        return iv if -2**31 <= iv < 2**31 else None
    return None


def truthy(v):
    return not (v is None or v is False or v == "" or (not isinstance(v, bool) and isinstance(v, (int, decimal.Decimal)) and v == 0))


# ---------------------------------------------------------------------------
# Orders

def order_requests(reqs):
    routes = {"/store/orders": "checkout", "/store/admin/orders/manual": "manual",
              "/store/admin/manual-order": "guest"}
    out = []
    for r in reqs:
        if r["method"] != "POST" or r["route"] not in routes or not r["is_object"]:
            continue
        d = r.doc
        ch = routes[r["route"]]
        items = d.get("items")
        state = "MISSING" if not isinstance(items, list) else ("EMPTY" if not items else "OK")
        lines = []
        if state == "OK":
            for i, it in enumerate(items):
                pid = js_str(it, "product_id") if isinstance(it, dict) else None
                q = js_int(it.get("quantity")) if isinstance(it, dict) else None
                lines.append((i + 1, pid, q))
        addr = d.get("address") if isinstance(d.get("address"), dict) else {}
        out.append(dict(seq=r["seq"], ts=r["request_ts"], channel=ch,
                        user_id=r["user_id"] if ch == "checkout" else js_str(d, "user_id"),
                        email=js_str(d, "email") if ch == "guest" else None,
                        address_id=js_str(d, "address_id"),
                        pm=js_str(d, "payment_method") if ch == "checkout" else None,
                        pm_given=ch == "checkout" and d.get("payment_method") is not None,
                        address={k: js_str(addr, k) for k in
                                 ("name", "phone", "address_line1", "city", "state", "pincode")},
                        state=state, lines=lines))
    return out


def empty(v):
    return v is None or v == ""


def process_orders(root, channels=("checkout", "manual", "guest")):
    reqs = [o for o in order_requests(requests(root)) if o["channel"] in channels]
    products = {p["id"]: p for p in rows(root, "products")}
    users = {u["id"] for u in rows(root, "shop_users")}
    addrs = {}
    for a in rows(root, "shop_addresses"):
        addrs.setdefault(a["id"], set()).add(a["user_id"])
    stock = {k: p["stock"] for k, p in products.items()}
    out = {}
    for o in reqs:
        ch = o["channel"]
        outcome = None
        if ch == "checkout":
            if o["address_id"] is None or o["state"] != "OK":
                outcome = "MISSING_FIELDS"
            elif o["user_id"] not in addrs.get(o["address_id"], set()):
                outcome = "ADDRESS_NOT_FOUND"
            elif o["pm_given"] and o["pm"] not in PAYMENT_METHODS:
                outcome = "INVALID_PAYMENT_METHOD"
        elif ch == "guest":
            if (o["state"] != "OK" or (empty(o["user_id"]) and empty(o["email"]))
                    or any(empty(v) for v in o["address"].values())):
                outcome = "MISSING_FIELDS"
            elif not empty(o["user_id"]) and o["user_id"] not in users:
                outcome = "USER_NOT_FOUND"
        else:
            if o["state"] == "MISSING":
                outcome = "MISSING_FIELDS"
            elif o["user_id"] not in users or o["address_id"] not in addrs:
                outcome = "NOT_FOUND"
            elif any(pid not in products for _, pid, _ in o["lines"]):
                outcome = "NOT_FOUND"
            elif any(q is None or q < 1 for _, _, q in o["lines"]):
                outcome = "INVALID_QUANTITY"
        failing = None
        if outcome is None and ch != "manual":
            for _, pid, q in o["lines"]:
                if pid not in products:
                    outcome = "PRODUCT_NOT_FOUND"
                    break
                if q is None or q < 1:
                    outcome = "INVALID_QUANTITY"
                    break
                if stock[pid] < q:
                    outcome = "INSUFFICIENT_STOCK"
                    failing = pid
                    break
        total = None
        if outcome is None:
            outcome = "ACCEPTED"
            total = decimal.Decimal(0)
            for _, pid, q in o["lines"]:
                p = products[pid]
                price = p["sale_price"] if (ch == "guest" and p["sale_price"] is not None) else p["price"]
                total += price * q
                if ch != "manual":
                    stock[pid] -= q
        out[o["seq"]] = (ch, outcome, total, failing)
    return out, stock


def allocate_stock(root):
    reqs = [o for o in order_requests(requests(root)) if o["channel"] in ("checkout", "guest")]
    products = {p["id"]: p for p in rows(root, "products")}
    stock = {k: p["stock"] for k, p in products.items()}
    out = {}
    for o in reqs:
        if o["state"] != "OK" or any(pid not in products or q is None or q < 1
                                     for _, pid, q in o["lines"]):
            out[o["seq"]] = (o["channel"], "INVALID", None)
            continue
        fail = next((pid for _, pid, q in o["lines"] if stock[pid] < q), None)
        if fail is None:
            for _, pid, q in o["lines"]:
                stock[pid] -= q
            out[o["seq"]] = (o["channel"], "ACCEPTED", None)
        else:
            out[o["seq"]] = (o["channel"], "INSUFFICIENT_STOCK", fail)
    return out, stock


# ---------------------------------------------------------------------------
# Carts and wishlists

def carts(root, created=None):
    """Final carts; ``created`` is filled with the seq of the request that made each line."""
    products = {p["id"]: p["stock"] for p in rows(root, "products")}
    cart = {}
    for r in requests(root):
        if r["user_id"] is None:
            continue
        if r["method"] == "POST" and r["route"] == "/store/cart":
            if r["bad_body"]:
                continue
            d = r.doc
            q = js_int(d["quantity"]) if "quantity" in d else 1
            pid = js_str(d, "product_id")
            if q is None or q < 1 or pid not in products or products[pid] < q:
                continue
            key = (r["user_id"], pid)
            if key in cart:
                cart[key][0] += q
            else:
                cart[key] = [q, r["request_ts"]]
                if created is not None:
                    created[key] = r["seq"]
        elif r["method"] == "PUT" and r["route"] == "/store/cart/:a":
            if r["bad_body"]:
                continue
            q = js_int(r.doc.get("quantity"))
            key = (r["user_id"], r["a"])
            if q is not None and q >= 1 and key in cart:
                cart[key][0] = q
        elif r["method"] == "DELETE" and r["route"] == "/store/cart/:a":
            if r["bad_body"]:
                continue
            cart.pop((r["user_id"], r["a"]), None)
    return cart


def wishlists(root):
    products = {p["id"] for p in rows(root, "products")}
    wl = {}
    for w in rows(root, "wishlists"):
        wl.setdefault((w["user_id"], w["product_id"]), w["created_at"])
    for r in requests(root):
        if r["user_id"] is None or r["bad_body"]:
            continue
        if r["method"] == "POST" and r["route"] == "/store/wishlist":
            pid = js_str(r.doc, "product_id")
            if pid in products and (r["user_id"], pid) not in wl:
                wl[(r["user_id"], pid)] = r["request_ts"]
        elif r["method"] == "DELETE" and r["route"] == "/store/wishlist/:a":
            wl.pop((r["user_id"], r["a"]), None)
    return wl


# ---------------------------------------------------------------------------
# Keyed tables


def _money(v):
    if not truthy(v):
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
    elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        d = decimal.Decimal(v.strip())
    else:
        return None
    d = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal("100000000") else None


def conform(d):
    def text(k):
        v = d.get(k)
        return v if isinstance(v, str) and v != "" else None

    kw = d.get("keywords")
    out = dict(name=text("name"), slug=text("slug"), description=text("description"),
               category_id=text("category_id"), price=_money(d.get("price")),
               sale_price=_money(d.get("sale_price")), sku=text("sku"),
               stock=js_int(d.get("stock")) if js_int(d.get("stock")) is not None else 0,
               weight=text("weight"), size_or_dimensions=text("size_or_dimensions"),
               keywords=[x for x in kw if isinstance(x, str)] if isinstance(kw, list) else [],
               is_bestseller=d.get("is_bestseller") is True,
               is_visible=not (d.get("is_visible") is False),
               stock_status=text("stock_status") or "upcoming")
    out["valid"] = all(out[k] is not None for k in ("name", "slug", "description", "category_id", "price"))
    return out


def insert_products(root):
    cats = {c["id"] for c in rows(root, "categories")}
    prods = rows(root, "products")
    slugs = {p["slug"] for p in prods}
    skus = {p["sku"] for p in prods if p["sku"] is not None}
    out = {}
    for r in of(requests(root), "POST", "/products/products"):
        if r["bad_body"]:
            out[r["seq"]] = ("MALFORMED", None)
            continue
        c = conform(r.doc)
        if not c["valid"]:
            o = "MISSING_FIELDS"
        elif c["slug"] in slugs or (c["sku"] is not None and c["sku"] in skus):
            o = "KEY_TAKEN"
        elif c["category_id"] not in cats:
            o = "UNKNOWN_CATEGORY"
        else:
            o = "CREATED"
            slugs.add(c["slug"])
            if c["sku"] is not None:
                skus.add(c["sku"])
        out[r["seq"]] = (o, c["slug"])
    return out


def replace_products(root, changes=None):
    cats = {c["id"] for c in rows(root, "categories")}
    prods = {p["id"]: dict(p, last_seq=None) for p in rows(root, "products")}
    for r in of(requests(root), "PUT", "/products/products/:a"):
        if r["bad_body"]:
            continue
        c = conform(r.doc)
        pid = r["a"]
        if not c["valid"] or pid not in prods:
            continue
        if any(q != pid and (p["slug"] == c["slug"] or (c["sku"] is not None and p["sku"] == c["sku"]))
               for q, p in prods.items()):
            continue
        if c["category_id"] not in cats:
            continue
        p = prods[pid]
        if changes is not None:
            changes.append((r["seq"], pid, p["stock"], c["stock"], c["name"]))
        for k in ("name", "slug", "description", "category_id", "price", "sale_price", "sku", "stock",
                  "weight", "size_or_dimensions", "keywords", "is_bestseller", "is_visible",
                  "stock_status"):
            p[k] = c[k]
        p["updated_at"] = r["request_ts"]
        p["last_seq"] = r["seq"]
    return prods


def slug_table(root, table, base, fields, create_ok, in_use=frozenset()):
    state = {x["id"]: dict(x) for x in rows(root, table)}
    n = 0
    for r in requests(root):
        if r["route"] not in (base, base + "/:a"):
            continue
        m, d = r["method"], r.doc
        if m == "POST" and r["route"] == base:
            if r["bad_body"] or not create_ok(d):
                continue
            if any(x["slug"] == d["slug"] for x in state.values()):
                continue
            n += 1
            state[f"new{n}"] = dict({f: js_str(d, f) for f in fields}, id=None,
                                    created_at=r["request_ts"], updated_at=r["request_ts"])
        elif m == "PUT" and r["route"] == base + "/:a":
            if r["bad_body"] or r["a"] not in state or not create_ok(d):
                continue
            if any(k != r["a"] and x["slug"] == d["slug"] for k, x in state.items()):
                continue
            state[r["a"]].update({f: js_str(d, f) for f in fields})
            state[r["a"]]["updated_at"] = r["request_ts"]
        elif m == "DELETE" and r["route"] == base + "/:a":
            if r["bad_body"] or r["a"] not in state or r["a"] in in_use:
                continue
            del state[r["a"]]
    return state


def categories(root):
    in_use = {p["category_id"] for p in rows(root, "products")}
    def ok(d):
        return bool(js_str(d, "name")) and bool(js_str(d, "slug"))

    return slug_table(root, "categories", "/api/categories", ["name", "slug"], ok, in_use)


def blogs(root):
    fields = ["title", "slug", "content", "featured_image", "meta_title", "meta_description"]
    def ok(d):
        return all(js_str(d, f) is not None for f in ("title", "slug", "content"))

    return slug_table(root, "blogs", "/blogs", fields, ok)


def restocks(root):
    changes = []
    replace_products(root, changes)
    return [c for c in changes if c[2] == 0 and c[3] > 0]


def restock_alerts(root):
    first = {}
    for seq, pid, _, _, name in restocks(root):
        first.setdefault(pid, (seq, name))
    users = {u["id"]: u["email"] for u in rows(root, "shop_users")}
    out = {}
    for n in rows(root, "product_notifications"):
        if n["notified"] is False and n["user_id"] in users and n["product_id"] in first:
            seq, name = first[n["product_id"]]
            out[n["id"]] = (seq, n["user_id"], users[n["user_id"]], n["product_id"], name,
                            f"\U0001F525 {name} is back in stock!",
                            f'Good news! The product "{name}" is available again. Grab it before it\'s gone!')
    return out


def addresses(root):
    state = {a["id"]: dict(a) for a in rows(root, "shop_addresses")}
    used = {o["address_id"] for o in rows(root, "shop_orders")}
    n = 0
    for r in requests(root):
        user = r["user_id"]
        if r["route"] == "/profile/addresses" and r["method"] == "POST":
            d = r.doc
            if user is None or r["bad_body"] or not all(
                    js_str(d, k) for k in ("name", "phone", "address", "city", "state", "pincode")):
                continue
            if d.get("is_default") is True:
                for a in state.values():
                    if a["user_id"] == user:
                        a["is_default"] = False
            n += 1
            state[f"new{n}"] = dict(user_id=user, name=d["name"], phone=d["phone"],
                                    address_line1=d["address"],
                                    address_line2=js_str(d, "address_line2") or None,
                                    city=d["city"], pincode=d["pincode"],
                                    is_default=d.get("is_default") is True)
        elif r["route"] == "/profile/addresses/:a" and r["method"] in ("PUT", "DELETE"):
            a = state.get(r["a"])
            if r["bad_body"] or a is None or a["user_id"] != user:
                continue
            if r["method"] == "DELETE":
                if r["a"] not in used:
                    del state[r["a"]]
                continue
            d = r.doc
            for k in ("name", "phone", "address_line1", "address_line2", "city", "pincode"):
                v = js_str(d, k)
                if k == "address_line1" and v is None:
                    v = js_str(d, "address")
                if v is not None:
                    a[k] = v
            if isinstance(d.get("is_default"), bool):
                if d["is_default"]:
                    for other in state.values():
                        if other["user_id"] == user:
                            other["is_default"] = False
                a["is_default"] = d["is_default"]
    return state


def images(root):
    products = {p["id"] for p in rows(root, "products")}
    state = {i["id"]: dict(i) for i in rows(root, "product_images")}
    n = 0
    for r in requests(root):
        if r["bad_body"]:
            continue
        d = r.doc or {}
        url = js_str(d, "image_url")
        order = js_int(d.get("sort_order"))
        if r["method"] == "POST" and r["route"] == "/products/images/:a":
            if r["a"] in products and url:
                n += 1
                state[f"new{n}"] = dict(product_id=r["a"], image_url=url,
                                        alt_text=js_str(d, "alt_text"),
                                        sort_order=order if order is not None else 0)
        elif r["route"] == "/products/images/:a/:b" and r["method"] in ("PUT", "DELETE"):
            cur = state.get(r["b"])
            if cur is None or cur["product_id"] != r["a"]:
                continue
            if r["method"] == "DELETE":
                del state[r["b"]]
            elif url:
                cur.update(image_url=url, alt_text=js_str(d, "alt_text"),
                           sort_order=order if order is not None else 0)
    return state


def newsletter(root):
    seen, out = set(), {}
    for r in of(requests(root), "POST", "/extras/newsletter"):
        if r["bad_body"]:
            out[r["seq"]] = (None, "MALFORMED")
            continue
        email = js_str(r.doc, "email")
        if not email:
            out[r["seq"]] = (email, "EMAIL_REQUIRED")
        elif email in seen:
            out[r["seq"]] = (email, "ALREADY_SUBSCRIBED")
        else:
            seen.add(email)
            out[r["seq"]] = (email, "SUBSCRIBED")
    return out


def import_users(root):
    taken = {u["email"] for u in rows(root, "shop_users")}
    out = {}
    for r in of(requests(root), "POST", "/api/auth/register"):
        if r["bad_body"]:
            out[r["seq"]] = (None, "MALFORMED")
            continue
        d = r.doc
        email = js_str(d, "email")
        if not all(js_str(d, k) for k in ("full_name", "email", "password_hash")):
            out[r["seq"]] = (email, "MISSING_FIELDS")
        elif email in taken:
            out[r["seq"]] = (email, "EMAIL_TAKEN")
        else:
            taken.add(email)
            out[r["seq"]] = (email, "CREATED")
    return out


def subscribe_restock(root):
    stock = {p["id"]: p["stock"] for p in rows(root, "products")}
    waiting = {(n["user_id"], n["product_id"]) for n in rows(root, "product_notifications")
               if n["user_id"] is not None and n["product_id"] is not None}
    out = {}
    for r in of(requests(root), "POST", "/products/notify-me"):
        if r["user_id"] is None:
            continue
        if r["bad_body"]:
            out[r["seq"]] = (None, "MALFORMED")
            continue
        pid = js_str(r.doc, "product_id")
        if not pid:
            o = "PRODUCT_REQUIRED"
        elif pid not in stock:
            o = "PRODUCT_NOT_FOUND"
        elif stock[pid] > 0:
            o = "IN_STOCK"
        elif (r["user_id"], pid) in waiting:
            o = "ALREADY_SUBSCRIBED"
        else:
            waiting.add((r["user_id"], pid))
            o = "SUBSCRIBED"
        out[r["seq"]] = (pid, o)
    return out


def order_status(root):
    orders = {o["id"]: [o["status"], None] for o in rows(root, "shop_orders")}
    for r in of(requests(root), "PUT", "/store/admin/orders/:a"):
        if r["bad_body"]:
            continue
        status = js_str(r.doc, "status")
        if status in ORDER_STATUSES and r["a"] in orders:
            orders[r["a"]] = [status, r["seq"]]
    return {k: tuple(v) for k, v in orders.items()}


def patch_users(root):
    users = {u["id"]: [u["full_name"], u["phone"], None] for u in rows(root, "shop_users")}
    for r in of(requests(root), "PUT", "/api/auth/profile"):
        if r["bad_body"] or r["user_id"] not in users:
            continue
        u = users[r["user_id"]]
        if js_str(r.doc, "full_name"):
            u[0] = r.doc["full_name"]
        if js_str(r.doc, "phone"):
            u[1] = r.doc["phone"]
        u[2] = r["seq"]
    return {k: tuple(v) for k, v in users.items()}


def delete_products(root):
    products = {p["id"] for p in rows(root, "products")}
    ordered = {i["product_id"] for i in rows(root, "order_items")}
    children = {}
    for table in ("product_images", "wishlists", "product_views", "product_notifications"):
        for row in rows(root, table):
            children.setdefault((table, row["product_id"]), set()).add(row["id"])
    out = {}
    for r in of(requests(root), "DELETE", "/products/products/:a"):
        pid = r["a"]
        if pid not in products:
            out[r["seq"]] = (pid, "NOT_FOUND", None, None, None, None)
        elif pid in ordered:
            out[r["seq"]] = (pid, "BLOCKED", None, None, None, None)
        else:
            products.discard(pid)
            out[r["seq"]] = (pid, "DELETED") + tuple(
                len(children.get((t, pid), ())) for t in
                ("product_images", "wishlists", "product_views", "product_notifications"))
    return out


def resolve_guests(root, accepted=None):
    """seq -> (resolution, given-or-found user id, created).  With
    ``accepted`` (a set of seqs), only those requests create users."""
    by_email = {}
    for u in rows(root, "shop_users"):
        if u["email"] is not None:
            by_email[u["email"]] = min(by_email.get(u["email"], u["id"]), u["id"])
    made, out = set(), {}
    for o in order_requests(requests(root)):
        if o["channel"] != "guest":
            continue
        if not empty(o["user_id"]):
            out[o["seq"]] = ("GIVEN", o["user_id"], False)
        elif o["email"] in by_email:
            out[o["seq"]] = ("BY_EMAIL", by_email[o["email"]], False)
        elif not empty(o["email"]):
            creates = o["email"] not in made and (accepted is None or o["seq"] in accepted)
            if creates:
                made.add(o["email"])
            out[o["seq"]] = ("NEW", None, creates)
        else:
            out[o["seq"]] = ("NONE", None, False)
    return out
