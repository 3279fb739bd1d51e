"""The whole shop as one state that takes logged requests one at a time, in plain Python.

Naive on purpose, for small inputs: what the jobs over the whole log are compared with.
New rows get ids of the form new:<table>:<seq>.
"""

from __future__ import annotations

from bazaar.sources.tables import ORDER_STATUSES, PAYMENT_METHODS, SHOP_TABLES
from tests import models as M

EDITABLE = ["name", "slug", "description", "category_id", "price", "sale_price", "sku", "stock", "weight", "size_or_dimensions",
            "keywords", "is_bestseller", "is_visible", "stock_status"]


class ShopModel:
    def __init__(self, root: str):
        self.t = {name: {r["id"]: dict(r) for r in M.rows(root, name)} for name in SHOP_TABLES}
        self.t["newsletters"] = {r["email"]: dict(r) for r in M.rows(root, "newsletters")}
        self.cart, self.outbox, self.moves = {}, {}, []
        self.log = M.requests(root)
        self.orders = {o["seq"]: o for o in M.order_requests(self.log)}

    def run(self, kinds=("catalog", "replace", "order", "account", "shopping")):
        for r in self.log:
            for kind in kinds:
                getattr(self, kind)(r)
        return self

    def new(self, table, r, **row):
        self.t[table][f"new:{table}:{r['seq']}"] = dict(row, id=f"new:{table}:{r['seq']}")

    # products and categories

    def key_taken(self, c, own=None):
        return any(i != own and (p["slug"] == c["slug"] or (c["sku"] is not None and p["sku"] == c["sku"])) for i, p in self.t["products"].items())

    def replace(self, r):
        if r["method"] != "PUT" or r["route"] != "/products/products/:a" or r["bad_body"]:
            return
        c, p = M.conform(r.doc), self.t["products"].get(r["a"])
        if not c["valid"] or p is None or self.key_taken(c, r["a"]) or c["category_id"] not in self.t["categories"]:
            return
        before = p["stock"]
        p.update({k: c[k] for k in EDITABLE}, updated_at=r["request_ts"])
        self.moves.append((r["a"], r["seq"], "REPLACEMENT", None, before, c["stock"]))
        if before == 0 and c["stock"] > 0:
            for n in self.t["product_notifications"].values():
                if n["product_id"] == r["a"]:
                    if n["notified"] is False and n["user_id"] in self.t["shop_users"]:
                        self.outbox[n["id"]] = (r["seq"], c["name"])
                    n["notified"] = True

    def catalog(self, r):
        m, route, d = r["method"], r["route"], r.doc
        products, categories = self.t["products"], self.t["categories"]
        if m == "POST" and route == "/products/products" and not r["bad_body"]:
            c = M.conform(d)
            if c["valid"] and not self.key_taken(c) and c["category_id"] in categories:
                self.new("products", r, **{k: c[k] for k in EDITABLE}, created_at=r["request_ts"], updated_at=r["request_ts"])
        elif m == "DELETE" and route == "/products/products/:a" and r["a"] in products:
            if not any(i["product_id"] == r["a"] for i in self.t["order_items"].values()):
                del products[r["a"]]
                for child in ("product_images", "wishlists", "product_views", "product_notifications"):
                    self.t[child] = {k: v for k, v in self.t[child].items() if v["product_id"] != r["a"]}
                self.cart = {k: v for k, v in self.cart.items() if k[1] != r["a"]}
        elif route in ("/api/categories", "/api/categories/:a") and not r["bad_body"]:
            named = m != "DELETE" and bool(M.js_str(d, "name")) and bool(M.js_str(d, "slug"))
            free = named and not any(i != r["a"] and c["slug"] == d["slug"] for i, c in categories.items())
            if m == "POST" and route == "/api/categories" and free:
                self.new("categories", r, name=d["name"], slug=d["slug"], created_at=r["request_ts"])
            elif m == "PUT" and r["a"] in categories and free:
                categories[r["a"]].update(name=d["name"], slug=d["slug"])
            elif m == "DELETE" and r["a"] in categories and not any(p["category_id"] == r["a"] for p in products.values()):
                del categories[r["a"]]
        elif route.startswith("/products/images/") and not r["bad_body"]:
            url, order = M.js_str(d or {}, "image_url"), M.js_int((d or {}).get("sort_order")) or 0
            own = self.t["product_images"].get(r["b"])
            if m == "POST" and r["b"] is None and r["a"] in products and url:
                self.new("product_images", r, product_id=r["a"], image_url=url, alt_text=M.js_str(d, "alt_text"), sort_order=order)
            elif own and own["product_id"] == r["a"]:
                if m == "DELETE":
                    del self.t["product_images"][r["b"]]
                elif m == "PUT" and url:
                    own.update(image_url=url, alt_text=M.js_str(d, "alt_text"), sort_order=order)

    # orders

    def order_refused(self, o):
        users, addresses, products = self.t["shop_users"], self.t["shop_addresses"], self.t["products"]
        if o["channel"] == "manual":
            return (o["state"] == "MISSING" or o["user_id"] not in users or o["address_id"] not in addresses
                    or any(pid not in products or q is None or q < 1 for _, pid, q in o["lines"]))
        if o["channel"] == "checkout":
            own = addresses.get(o["address_id"])
            if o["state"] != "OK" or own is None or own["user_id"] != o["user_id"] or (o["pm_given"] and o["pm"] not in PAYMENT_METHODS):
                return True
        elif (o["state"] != "OK" or (M.empty(o["user_id"]) and M.empty(o["email"])) or any(map(M.empty, o["address"].values()))
              or (not M.empty(o["user_id"]) and o["user_id"] not in users)):
            return True
        return any(pid not in products or q is None or q < 1 or products[pid]["stock"] < q for _, pid, q in o["lines"])

    def order(self, r):
        if r["method"] == "PUT" and r["route"] == "/store/admin/orders/:a" and not r["bad_body"]:
            if r["a"] in self.t["shop_orders"] and M.js_str(r.doc, "status") in ORDER_STATUSES:
                self.t["shop_orders"][r["a"]]["status"] = r.doc["status"]
        o = self.orders.get(r["seq"])
        if o is None or self.order_refused(o):
            return
        user, address, guest, total, taken = o["user_id"], o["address_id"], o["channel"] == "guest", 0, {}
        if guest:
            if M.empty(user):
                user = min((u["id"] for u in self.t["shop_users"].values() if u["email"] == o["email"]), default=None)
                if user is None:
                    self.new("shop_users", r, full_name="Guest User", email=o["email"], phone=None)
                    user = f"new:shop_users:{r['seq']}"
            self.new("shop_addresses", r, user_id=user, **o["address"], is_default=False)
            address = f"new:shop_addresses:{r['seq']}"
        for line, pid, q in o["lines"]:
            p = self.t["products"][pid]
            price = p["sale_price"] if guest and p["sale_price"] is not None else p["price"]
            total += price * q
            taken[pid] = taken.get(pid, 0) + q
            self.t["order_items"][f"new:{r['seq']}:{line}"] = dict(order_id=f"new:shop_orders:{r['seq']}", product_id=pid, quantity=q, price_snapshot=price, product_name_snapshot=p["name"])
        for pid, q in taken.items() if o["channel"] != "manual" else ():
            p = self.t["products"][pid]
            self.moves.append((pid, r["seq"], "ORDER", q, p["stock"], p["stock"] - q))
            p.update(stock=p["stock"] - q, updated_at=r["request_ts"])
        self.new("shop_orders", r, user_id=user, address_id=address, total_amount=total, status="pending", created_at=r["request_ts"])

    # accounts

    def account(self, r):
        m, route, d, user, addresses = r["method"], r["route"], r.doc, r["user_id"], self.t["shop_addresses"]
        if r["bad_body"]:
            return
        text = lambda k: M.js_str(d, k)
        if m == "POST" and route == "/api/auth/register":
            if all(map(text, ("full_name", "email", "password_hash"))) and not any(u["email"] == d["email"] for u in self.t["shop_users"].values()):
                self.new("shop_users", r, full_name=d["full_name"], email=d["email"], phone=text("phone") or None)
        elif m == "PUT" and route == "/api/auth/profile" and user in self.t["shop_users"]:
            self.t["shop_users"][user].update({k: d[k] for k in ("full_name", "phone") if text(k)})
        elif m == "POST" and route == "/extras/newsletter" and text("email"):
            row = self.t["newsletters"].setdefault(d["email"], {"email": d["email"]})
            row["is_subscribed"] = True
        elif m == "POST" and route == "/profile/addresses" and user is not None and all(map(text, ("name", "phone", "address", "city", "state", "pincode"))):
            default = d.get("is_default") is True
            self.one_default(user, default)
            self.new("shop_addresses", r, user_id=user, name=d["name"], phone=d["phone"], address_line1=d["address"], city=d["city"], state=d["state"], pincode=d["pincode"], is_default=default)
        elif route == "/profile/addresses/:a" and r["a"] in addresses and user is not None and addresses[r["a"]]["user_id"] == user:
            if m == "DELETE":
                if not any(o["address_id"] == r["a"] for o in self.t["shop_orders"].values()):
                    del addresses[r["a"]]
            elif m == "PUT":
                given = {k: text(k) for k in ("name", "phone", "address_line1", "city", "state", "pincode")}
                given["address_line1"] = given["address_line1"] if given["address_line1"] is not None else text("address")
                addresses[r["a"]].update({k: v for k, v in given.items() if v is not None})
                if isinstance(d.get("is_default"), bool):
                    self.one_default(user, d["is_default"])
                    addresses[r["a"]]["is_default"] = d["is_default"]

    def one_default(self, user, set_now):
        for a in self.t["shop_addresses"].values():
            if set_now and a["user_id"] == user:
                a["is_default"] = False

    # wishlists, carts and the waiting list

    def shopping(self, r):
        m, route, user = r["method"], r["route"], r["user_id"]
        if r["bad_body"] or user is None:
            return
        pid = M.js_str(r.doc, "product_id") if m == "POST" else r["a"]
        p, pair = self.t["products"].get(pid), (user, pid)
        listed = lambda table: [i for i, w in self.t[table].items() if (w["user_id"], w["product_id"]) == pair]
        if m == "POST" and route == "/store/wishlist" and p and not listed("wishlists"):
            self.new("wishlists", r, user_id=user, product_id=pid, created_at=r["request_ts"])
        elif m == "DELETE" and route == "/store/wishlist/:a":
            for i in listed("wishlists"):
                del self.t["wishlists"][i]
        elif m == "POST" and route == "/products/notify-me" and p and p["stock"] <= 0 and not listed("product_notifications"):
            self.new("product_notifications", r, user_id=user, product_id=pid, notified=False)
        elif m == "POST" and route == "/store/cart":
            q = M.js_int(r.doc["quantity"]) if "quantity" in r.doc else 1
            if q is not None and 1 <= q and p and q <= p["stock"]:
                line = self.cart.setdefault(pair, [0, r["request_ts"]])
                line[0] += q
        elif m == "PUT" and route == "/store/cart/:a" and pair in self.cart:
            q = M.js_int(r.doc.get("quantity"))
            if q is not None and q >= 1:
                self.cart[pair][0] = q
        elif m == "DELETE" and route == "/store/cart/:a":
            self.cart.pop(pair, None)
