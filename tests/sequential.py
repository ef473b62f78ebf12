"""A plain-Python, load-by-load model of the warehouse loads, used to check the Spark merges.

It cleans each landed batch and applies the merges one load at a time with dictionaries, the way
a weekly run would, so it shares no logic with the set-based Spark operators it checks.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd

SEX = {"1": "1", "m": "1", "male": "1", "2": "2", "f": "2", "female": "2"}
WORDS = ["one", "two", "three", "four", "five"]
RATING = {}
for _n, _w in enumerate(WORDS, 1):
    RATING.update({_w: _n, str(_n): _n, ("1 star" if _n == 1 else f"{_n} stars"): _n, f"{_n}*": _n, "*" * _n: _n})
VERIFIED = {"yes", "y", "true", "t", "1", "verified", "purchased", "confirmed"}
ALLOWED = {"Apparel", "Automotive", "Baby", "Beauty", "Books", "Camera", "Digital_Ebook_Purchase", "Electronics",
           "Furniture", "Grocery", "Health & Personal Care", "Major Appliances", "Mobile_Apps", "Mobile_Electronics",
           "Musical Instruments", "Office Products", "Other", "Outdoors", "Personal_Care_Appliances", "Pet Products",
           "Shoes", "Sports", "Tools", "Toys", "Video Games", "Watches", "Wireless"}


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _trim(v):
    return v.strip(" ") if isinstance(v, str) else v


def records(path: str) -> list[dict]:
    df = pd.read_parquet(path)
    out = []
    for r in df.to_dict("records"):
        out.append({k: _none(v) for k, v in r.items()})
    return out


def clean(rows: list[dict], table: str) -> list[tuple]:
    """Clean one batch of landed rows (dicts) into tuples in clean-table column order."""
    staged = []
    for r in rows:
        if table == "customer":
            t = (r["id"], r["name"] if r["name"] is not None else "Unknown",
                 r["sex"] if r["sex"] is not None else "Other",
                 r["mail"] if r["mail"] is not None else "unknown@gmail.com",
                 r["birthdate"] if r["birthdate"] is not None else dt.date(1900, 1, 1), r["created_at"])
            if t[0] is None:
                continue
        elif table == "location":
            t = (r["id"], r["street_address"], r["city"], r["state"], r["country"], r["zipcode"])
            if any(v is None for v in t):
                continue
        elif table == "customer_location":
            t = (r["id"], r["customer_id"], r["location_id"], r["created_at"], r["updated_at"])
            if any(v is None for v in t):
                continue
        elif table == "product":
            t = (r["product_id"], r["product_title"], r["currency"], r["price"], r["created_at"], r["updated_at"])
            if any(v is None for v in t):
                continue
        elif table == "category":
            t = (r["id"], r["category_name"])
            if any(v is None for v in t):
                continue
        elif table == "product_category":
            t = (r["id"], r["product_id"], r["category_id"])
            if any(v is None for v in t):
                continue
        elif table == "review":
            t = (r["id"], r["customer_id"], r["product_id"], r["star_rating"],
                 0 if r["helpful_votes"] is None else r["helpful_votes"],
                 0 if r["total_votes"] is None else r["total_votes"],
                 "Unknown" if r["marketplace"] is None else r["marketplace"],
                 "N" if r["verified_purchase"] is None else r["verified_purchase"],
                 "" if r["review_headline"] is None else r["review_headline"],
                 "" if r["review_body"] is None else r["review_body"], r["updated_at"])
            if any(v is None for v in t[:4]):
                continue
        staged.append(t)
    out = []
    for t in dict.fromkeys(staged):
        t = tuple(_trim(v) for v in t)
        if table == "customer":
            t = t[:2] + (SEX.get(t[2].lower(), "3"),) + t[3:]
        elif table == "location":
            z = str(int(t[5]))
            t = t[:5] + ((z.rjust(6, "0"))[:6],)
        elif table == "category":
            t = (t[0], t[1] if t[1] in ALLOWED else "Other")
        elif table == "review":
            n = RATING.get(t[3].lower())
            if n is None:
                continue
            t = t[:3] + (n,) + t[4:7] + (t[7].lower() in VERIFIED,) + t[8:]
        out.append(t)
    return out


def batches(rows: list[dict], table: str) -> dict:
    by_load = defaultdict(list)
    for r in rows:
        by_load[r["_ingested_at"]].append(r)
    return {load: clean(rs, table) for load, rs in by_load.items()}


def _key(v):
    # ascending with NULL first; strings compare by UTF-8 bytes like Spark
    if v is None:
        return (0,)
    if isinstance(v, str):
        return (1, v.encode("utf-8"))
    return (1, v)


def order(t):
    return tuple(_key(v) for v in t)


class Scd1:
    def __init__(self):
        self.rows = {}   # bk -> [sk, *values]
        self.max_sk = 0

    def apply(self, batch: list[tuple]):
        """batch: tuples (bk, *values)."""
        bks = [t[0] for t in batch]
        if len(bks) != len(set(bks)):
            raise ValueError("two rows for one key")
        start = self.max_sk
        for i, t in enumerate(sorted(batch, key=order), 1):
            if t[0] in self.rows:
                self.rows[t[0]] = [self.rows[t[0]][0], *t[1:]]
            else:
                self.rows[t[0]] = [start + i, *t[1:]]
        self.max_sk = max([0] + [v[0] for v in self.rows.values()])

    def current(self, bk):
        r = self.rows.get(bk)
        return None if r is None else r[0]


class Scd2:
    def __init__(self):
        self.rows = []   # dicts: sk, bk, values, valid_from, valid_to, is_current
        self.max_sk = 0

    def apply(self, batch: list[tuple], ts_index: int, sort_key):
        """batch tuples (bk, ...); ts at ts_index; sort_key gives the numbering order."""
        ordered = sorted(batch, key=sort_key)
        first_ts = {}
        for t in ordered:
            first_ts.setdefault(t[0], t[ts_index])
            first_ts[t[0]] = min(first_ts[t[0]], t[ts_index])
        for r in self.rows:
            if r["is_current"] and r["bk"] in first_ts:
                r["is_current"] = False
                r["valid_to"] = first_ts[r["bk"]]
        start = self.max_sk
        new = []
        for i, t in enumerate(ordered, 1):
            new.append({"sk": start + i, "bk": t[0], "t": t, "valid_from": t[ts_index], "valid_to": None,
                        "is_current": True})
        for a, b in zip(new, new[1:]):
            if a["bk"] == b["bk"]:
                a["valid_to"] = b["valid_from"]
                a["is_current"] = False
        self.rows.extend(new)
        self.max_sk = max([0] + [r["sk"] for r in self.rows])

    def current(self, bk):
        for r in self.rows:
            if r["bk"] == bk and r["is_current"]:
                return r["sk"]
        return None


def replay(folder: str, calendar_days: set):
    """Apply every load of shoppers, product_versions and reviews in time order.

    Returns (dim_customer rows, dim_product rows, fact rows, drop report rows).
    """
    cust = batches(records(f"{folder}/shoppers.parquet"), "customer")
    prod = batches(records(f"{folder}/product_versions.parquet"), "product")
    rev = batches(records(f"{folder}/reviews.parquet"), "review")
    dc, dp = Scd1(), Scd2()
    facts, fact_max, report = [], 0, []
    for load in sorted(set(cust) | set(prod) | set(rev)):
        if load in cust:
            dc.apply([(t[0],) + t[1:] for t in cust[load]])
        if load in prod:
            dp.apply(prod[load], 5, lambda t: order((t[0], t[5], t[1], t[2], t[3], t[4])))
        if load not in rev:
            continue
        kept, miss = [], [0, 0, 0]
        for t in rev[load]:
            ck, pk = dc.current(t[1]), dp.current(t[2])
            dk = int(t[10].strftime("%Y%m%d")) if t[10] in calendar_days else None
            miss[0] += ck is None
            miss[1] += pk is None
            miss[2] += dk is None
            if ck is not None and pk is not None and dk is not None:
                kept.append((t[0], pk, ck, dk) + t[3:10])
        report.append((load, len(rev[load]), *miss, len(kept)))
        ids = [t[0] for t in kept]
        if len(ids) != len(set(ids)):
            raise ValueError("two rows for one review in a load")
        hit = set(ids)
        for f in facts:
            if f[1] in hit:
                f[-1] = False
        for i, t in enumerate(sorted(kept, key=order), 1):
            facts.append([fact_max + i, *t, True])
        fact_max = max([0] + [f[0] for f in facts])
    dim_customer = [(v[0], k, *v[1:]) for k, v in dc.rows.items()]
    dim_product = [(r["sk"], r["bk"], *r["t"][1:4], r["valid_from"], r["valid_to"], r["is_current"]) for r in dp.rows]
    return dim_customer, dim_product, [tuple(f) for f in facts], report
