"""A brute-force, row-by-row model of the nightly load, written straight
from the rules, used only to check the Spark plans.

It processes drops and cost snapshots one at a time, in order, with plain
Python dictionaries, exactly as a sequential nightly job would.  It is slow
and only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

CAL_START, CAL_END = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
OPEN_END = dt.date(9999, 12, 31)
FIRST_LOAD = dt.date(2000, 1, 1)
TYPES = ("receipt", "sale_out", "transfer_in", "transfer_out", "adjustment")


def load(data_dir: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{data_dir}/{name}.parquet")
    df = df.astype(object).where(pd.notna(df), None)
    return df.to_dict("records")


def as_date(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return pd.Timestamp(v).date()


def norm_sku(s):
    return None if s is None else s.strip().upper()


def parse_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        if not m:
            return None
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_int(s, point_zero=False):
    if s is None:
        return None
    t = s.strip()
    pat = r"[+-]?[0-9]+(\.0)?" if point_zero else r"[+-]?[0-9]+"
    if not re.fullmatch(pat, t):
        return None
    v = int(t[:-2]) if t.endswith(".0") and point_zero else int(t)
    return v if -(2**31) <= v < 2**31 else None


def parse_dec(s, places, precision):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - places) else None


def parse_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


# -- cleaning -----------------------------------------------------------------


def clean_sales(rows):
    """Cleaned rows plus per-row fate: None (kept), 'repeat' or 'missing'."""
    seen, out, fate = set(), [], {}
    for r in sorted(rows, key=lambda r: (r["drop_date"], r["line_no"])):
        key = (r["drop_date"], r["transaction_id"])
        rid = (r["drop_date"], r["line_no"])
        if key in seen:
            fate[rid] = "repeat"
            continue
        seen.add(key)
        c = dict(
            drop_date=as_date(r["drop_date"]), line_no=r["line_no"], transaction_id=r["transaction_id"],
            transaction_date=parse_date(r["transaction_date"]), store_id=r["store_id"], sku=norm_sku(r["sku"]),
            quantity=parse_int(r["quantity"], True), unit_price=parse_dec(r["unit_price"], 2, 10),
            customer_id=r["customer_id"], payment_method=r["payment_method"],
        )
        if any(c[k] is None for k in ("transaction_id", "store_id", "sku", "transaction_date")):
            fate[rid] = "missing"
            continue
        q, p = c["quantity"], c["unit_price"]
        c["total_amount"] = None if q is None or p is None else (q * p)
        c["is_return"] = None if q is None else q < 0
        fate[rid] = None
        out.append(c)
    return out, fate


def sign_ok(t, q):
    if t in ("sale_out", "transfer_out") and q > 0:
        return False
    if t in ("receipt", "transfer_in") and q < 0:
        return False
    return True


def clean_moves(rows):
    seen, out, fate = set(), [], {}
    for r in sorted(rows, key=lambda r: (r["drop_date"], r["line_no"])):
        key = (r["drop_date"], r["movement_id"])
        rid = (r["drop_date"], r["line_no"])
        if key in seen:
            fate[rid] = "repeat"
            continue
        seen.add(key)
        c = dict(
            drop_date=as_date(r["drop_date"]), line_no=r["line_no"], movement_id=r["movement_id"],
            movement_date=parse_date(r["movement_date"]), sku=norm_sku(r["sku"]), warehouse_id=r["warehouse_id"],
            movement_type=r["movement_type"], quantity=parse_int(r["quantity"]), reference_id=r["reference_id"],
            notes=r["notes"],
        )
        if any(c[k] is None for k in ("movement_id", "sku", "warehouse_id", "movement_type", "quantity", "movement_date")):
            fate[rid] = "missing"
            continue
        c["sign_ok"] = sign_ok(c["movement_type"], c["quantity"])
        fate[rid] = None
        out.append(c)
    return out, fate


def clean_costs(rows):
    """Cleaned cost rows per snapshot date, in snapshot order."""
    seen, out = set(), {}
    for r in sorted(rows, key=lambda r: (r["snapshot_date"], r["line_no"])):
        snap = as_date(r["snapshot_date"])
        out.setdefault(snap, [])
        sku = norm_sku(r["sku"])
        if (snap, sku) in seen:
            continue
        seen.add((snap, sku))
        cost = parse_dec(r["unit_cost"], 4, 10)
        if sku is None or r["supplier_id"] is None or cost is None or cost <= 0:
            continue
        out[snap].append(dict(sku=sku, supplier_id=r["supplier_id"], unit_cost=cost, currency=r["currency"], uom=r["uom"], extracted_at=parse_ts(r["extracted_at"])))
    return dict(sorted(out.items()))


def clean_counts(rows):
    out = []
    for r in rows:
        c = dict(snapshot_date=parse_date(r["snapshot_date"]), sku=norm_sku(r["sku"]), warehouse_id=r["warehouse_id"],
                 reported_qty=parse_int(r["reported_qty"]), snapshot_source=r["snapshot_source"], snapshot_taken_at=parse_ts(r["snapshot_taken_at"]))
        if any(c[k] is None for k in ("snapshot_date", "sku", "warehouse_id", "reported_qty")):
            continue
        out.append(c)
    return out


# -- dimensions ----------------------------------------------------------------


def product_skus(catalog):
    return {norm_sku(r["sku"]) for r in catalog if norm_sku(r["sku"]) is not None}


def store_ids(stores):
    return {r["store_id"] for r in stores if r["store_id"] is not None}


# -- SCD2 merge, one snapshot at a time ---------------------------------------------


def _same(a, b):
    if a is None and b is None:
        return True
    if a is None or b is None:
        return False
    if isinstance(a, str):
        return a.strip() == b.strip()
    return a == b


class CostDimension:
    def __init__(self):
        self.rows = {-1: dict(cost_key=-1, sku="__UNKNOWN__", unit_cost=Decimal(0), supplier_id="__UNKNOWN__", currency="NZD", uom="each",
                              effective_from=FIRST_LOAD, effective_to=OPEN_END, is_current=False, opened_by=None, closed_by=None)}
        self.next_key = 1
        self.log = []
        self.classes = []
        self.counts = {}

    def current(self):
        return {r["sku"]: r for r in self.rows.values() if r["is_current"] and r["cost_key"] != -1}

    def merge(self, snap, rows):
        eff = max((r["extracted_at"] for r in rows if r["extracted_at"]), default=None)
        eff = eff.date() if eff else snap
        first = len(self.rows) == 1
        cur = self.current()
        src = {r["sku"]: r for r in rows}
        new, t2, t1, gone, same = [], [], [], [], []
        for sku in sorted(set(cur) | set(src)):
            c, s = cur.get(sku), src.get(sku)
            if c is None:
                new.append(s)
            elif s is None:
                gone.append(c)
            elif not (_same(c["unit_cost"], s["unit_cost"]) and _same(c["supplier_id"], s["supplier_id"])):
                t2.append((c, s))
            elif not (_same(c["currency"], s["currency"]) and _same(c["uom"], s["uom"])):
                t1.append((c, s))
            else:
                same.append(s)
        def attrs(r, names):
            return {a: r[a] for a in names}
        tracked = ("unit_cost", "supplier_id", "currency", "uom")
        for s in new:
            k = self._open(s, FIRST_LOAD if first else eff, snap)
            self.log.append(dict(snapshot_date=snap, sku=s["sku"], change_type="insert_initial", closed_cost_key=None, new_cost_key=k,
                                 old_attributes=None, new_attributes=attrs(s, tracked), notes="first-load bulk insert" if first else "new SKU"))
        for c, s in t2:
            if not c["effective_from"] < eff:
                raise ValueError("range")
            old = attrs(c, tracked)
            c.update(effective_to=eff, is_current=False, closed_by=snap)
            k = self._open(s, eff, snap)
            self.log.append(dict(snapshot_date=snap, sku=s["sku"], change_type="type2_change", closed_cost_key=c["cost_key"], new_cost_key=k,
                                 old_attributes=old, new_attributes=attrs(s, tracked), notes=diff(old, s, ("unit_cost", "supplier_id"))))
        for c, s in t1:
            old = attrs(c, ("currency", "uom"))
            c.update(currency=s["currency"], uom=s["uom"])
            self.log.append(dict(snapshot_date=snap, sku=s["sku"], change_type="type1_update", closed_cost_key=c["cost_key"], new_cost_key=c["cost_key"],
                                 old_attributes=old, new_attributes=attrs(s, ("currency", "uom")), notes=diff(old, s, ("currency", "uom"))))
        for c in gone:
            old = attrs(c, tracked)
            c.update(effective_to=eff, is_current=False, closed_by=snap)
            self.log.append(dict(snapshot_date=snap, sku=c["sku"], change_type="discontinued", closed_cost_key=c["cost_key"], new_cost_key=None,
                                 old_attributes=old, new_attributes=None, notes="SKU disappeared from source"))
        for cls, items in (("new", new), ("type2_change", t2), ("type1_update", t1), ("discontinued", gone), ("unchanged", same)):
            for it in items:
                r = it[1] if isinstance(it, tuple) else it
                self.classes.append((snap, r["sku"], cls))
        self.counts[snap] = dict(inserted_new=len(new), closed=len(t2), opened=len(t2), updated_t1=len(t1), discontinued=len(gone),
                                 unchanged=len(same), audit_logged=len(new) + len(t2) + len(t1) + len(gone))
        return eff

    def _open(self, s, start, snap):
        k = self.next_key
        self.next_key += 1
        self.rows[k] = dict(cost_key=k, sku=s["sku"], unit_cost=s["unit_cost"], supplier_id=s["supplier_id"], currency=s["currency"], uom=s["uom"],
                            effective_from=start, effective_to=OPEN_END, is_current=True, opened_by=snap, closed_by=None)
        return k

    def lookup(self, sku, day):
        for r in self.rows.values():
            if r["sku"] == sku and r["cost_key"] != -1 and r["effective_from"] <= day < r["effective_to"]:
                return r
        return None


def render(v):
    if v is None:
        return "None"
    if isinstance(v, str):
        return "'" + v + "'"
    return str(v)


def diff(old, new, names):
    return "; ".join(f"{a}: {render(old[a])} → {render(new[a])}" for a in names if not _same(old[a], new[a]))


# -- the nightly load ---------------------------------------------------------------


def run(data_dir: str) -> dict:
    sales_raw = load(data_dir, "sale_extract")
    moves_raw = load(data_dir, "stock_moves")
    cost_raw = load(data_dir, "cost_extract")
    catalog = load(data_dir, "product_catalog")
    stores = load(data_dir, "store_master")
    counts_raw = load(data_dir, "stock_counts")
    products, store_set = product_skus(catalog), store_ids(stores)

    cs, sale_fate = clean_sales(sales_raw)
    cm, move_fate = clean_moves(moves_raw)
    costs = clean_costs(cost_raw)
    for r in cost_raw:
        costs.setdefault(as_date(r["snapshot_date"]), [])
    costs = dict(sorted(costs.items()))

    dim = CostDimension()
    drops = sorted({as_date(r["drop_date"]) for r in sales_raw} | {as_date(r["drop_date"]) for r in moves_raw})
    sales_by_drop, moves_by_drop = {}, {}
    for r in cs:
        sales_by_drop.setdefault(r["drop_date"], []).append(r)
    for r in cm:
        moves_by_drop.setdefault(r["drop_date"], []).append(r)
    pending = list(costs.items())
    fact, loaded_ids, rejects = {}, set(), {}
    ledger, moved_ids, move_rejects = {}, set(), {}
    for rid, f in sale_fate.items():
        if f == "repeat":
            rejects[rid] = "duplicate"
        elif f == "missing":
            rejects[rid] = "missing_field"
    for rid, f in move_fate.items():
        if f == "repeat":
            move_rejects[rid] = "duplicate"
        elif f == "missing":
            move_rejects[rid] = "missing_field"
    effective = {}
    for d in drops:
        while pending and pending[0][0] <= d:
            snap, rows = pending.pop(0)
            effective[snap] = dim.merge(snap, rows)
        for r in sorted(sales_by_drop.get(d, []), key=lambda r: r["line_no"]):
            rid = (d, r["line_no"])
            day = r["transaction_date"]
            if r["transaction_id"] in loaded_ids:
                reason = "duplicate"
            elif not CAL_START <= day <= CAL_END:
                reason = "outside_calendar"
            elif r["sku"] not in products:
                reason = "unknown_product"
            elif r["store_id"] not in store_set:
                reason = "unknown_store"
            elif r["quantity"] is None or r["quantity"] == 0:
                reason = "bad_quantity"
            elif r["unit_price"] is None:
                reason = "missing_price"
            else:
                reason = None
            if reason:
                rejects[rid] = reason
                continue
            v = dim.lookup(r["sku"], day)
            loaded_ids.add(r["transaction_id"])
            fact[r["transaction_id"]] = dict(
                transaction_id=r["transaction_id"], sale_date=day, sku=r["sku"], store_id=r["store_id"],
                cost_key=v["cost_key"] if v else -1, unit_cost=v["unit_cost"] if v else Decimal(0),
                quantity=r["quantity"], unit_price=r["unit_price"], total_amount=r["total_amount"], is_return=r["is_return"],
                is_orphan_cost=v is None, drop_date=d,
            )
        for r in sorted(moves_by_drop.get(d, []), key=lambda r: r["line_no"]):
            rid = (d, r["line_no"])
            day = r["movement_date"]
            if r["movement_id"] in moved_ids:
                reason = "duplicate"
            elif not CAL_START <= day <= CAL_END:
                reason = "outside_calendar"
            elif r["sku"] not in products:
                reason = "unknown_product"
            elif r["warehouse_id"] not in store_set:
                reason = "unknown_warehouse"
            elif r["movement_type"] not in TYPES:
                reason = "bad_type"
            elif r["quantity"] == 0 or not r["sign_ok"]:
                reason = "bad_sign"
            else:
                reason = None
            if reason:
                move_rejects[rid] = reason
                continue
            moved_ids.add(r["movement_id"])
            ledger[r["movement_id"]] = dict(r, drop_date=d)
    while pending:
        snap, rows = pending.pop(0)
        effective[snap] = dim.merge(snap, rows)
    # A row of a drop after the one its id loaded from is a duplicate,
    # whatever else is wrong with it.
    sale_ids = {(as_date(r["drop_date"]), r["line_no"]): r["transaction_id"] for r in sales_raw}
    for rid in rejects:
        f = fact.get(sale_ids[rid])
        if f is not None and rid[0] > f["drop_date"]:
            rejects[rid] = "duplicate"
    move_ids = {(as_date(r["drop_date"]), r["line_no"]): r["movement_id"] for r in moves_raw}
    for rid in move_rejects:
        f = ledger.get(move_ids[rid])
        if f is not None and rid[0] > f["drop_date"]:
            move_rejects[rid] = "duplicate"
    return dict(
        clean_sales=cs, clean_moves=cm, costs=costs, dim=dim, fact=fact, rejects=rejects, ledger=ledger,
        move_rejects=move_rejects, drops=drops, effective=effective, products=products, stores=store_set,
        counts=clean_counts(counts_raw),
    )


def scope_by_drop(ledger: dict, drops: list, lookback: int = 90):
    """Reconciliation scope refreshed after each drop, and retirements."""
    scope, retired = {}, []
    loaded = []
    by_drop = {}
    for r in ledger.values():
        by_drop.setdefault(r["drop_date"], []).append(r)
    for d in drops:
        loaded.extend(by_drop.get(d, []))
        if not loaded:
            continue
        as_of = max(r["movement_date"] for r in loaded)
        last = {}
        for r in loaded:
            p = (r["sku"], r["warehouse_id"])
            last[p] = max(last.get(p, r["movement_date"]), r["movement_date"])
        recent = {p for p, m in last.items() if m >= as_of - dt.timedelta(days=lookback)}
        for p, s in scope.items():
            if s["is_in_scope"] and p not in recent:
                s.update(is_in_scope=False, removed_at=as_of, notes="retired")
                retired.append((p[0], p[1], d, as_of, last[p]))
        for p in recent:
            if p in scope:
                scope[p].update(is_in_scope=True, removed_at=None, notes="scoped")
            else:
                scope[p] = dict(is_in_scope=True, added_at=as_of, removed_at=None, notes="scoped")
    return scope, retired


def dense(ledger: dict, pairs: set, start: dt.date, end: dt.date):
    out = {}
    per_pair = {}
    for r in ledger.values():
        per_pair.setdefault((r["sku"], r["warehouse_id"]), []).append(r)
    day = start
    while day <= end:
        for p in pairs:
            out[(day, p[0], p[1])] = sum(r["quantity"] for r in per_pair.get(p, []) if r["movement_date"] <= day)
        day += dt.timedelta(days=1)
    return out
