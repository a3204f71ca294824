"""Queries without oracle SQL, checked against independent pure-Python versions on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starledger.plans import feed_audits, first_load, loads

from python_parsers import calendar_label, first_number, lenient, strict


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def odd(odd_dir):
    return {n: table(odd_dir, n) for n in ("order_headers", "order_lines", "sales_targets", "customer_keys", "product_keys", "load_tracker")}


def test_lenient_dates(spark, odd_dir, odd):
    got = {r[0]: r[1] for r in feed_audits.parse_dates_lenient_report(spark, odd_dir).collect()}
    texts = {h["order_date"] for h in odd["order_headers"] if h["order_date"] is not None}
    assert set(got) == texts
    assert {t: lenient(t) for t in texts} == got


def test_unparsed_dates(spark, odd_dir, odd):
    counts = Counter(h["order_date"] for h in odd["order_headers"])
    want = {t: (n, lenient(t)) for t, n in counts.items() if strict(t) is None}
    got = {r[0]: (r[1], r[2]) for r in feed_audits.unparsed_dates(spark, odd_dir).collect()}
    assert got == want


def test_impute_mode_date(spark, odd_dir, odd):
    parsed = [lenient(h["order_date"]) for h in odd["order_headers"]]
    counts = Counter(d for d in parsed if d is not None)
    fill = min(counts, key=lambda d: (-counts[d], d)) if counts else dt.date(2018, 1, 1)
    want = Counter((h["order_id"], h["order_date"], p or fill, p is None) for h, p in zip(odd["order_headers"], parsed))
    got = Counter(tuple(r) for r in feed_audits.impute_mode_date_report(spark, odd_dir).collect())
    assert got == want


def test_ingest_statuses(spark, odd_dir, odd):
    want = Counter(
        "no_order_id" if h["order_id"] is None else ("bad_date" if strict(h["order_date"]) is None else "ok")
        for h in odd["order_headers"]
    )
    got = Counter(r["status"] for r in feed_audits.ingest_order_headers_job(spark, odd_dir).collect())
    assert got == want
    want = Counter(
        "no_order_id" if l["order_id"] is None
        else ("null_measure" if None in (l["amount"], l["profit"], l["quantity"]) else "ok")
        for l in odd["order_lines"]
    )
    got = Counter(r["status"] for r in feed_audits.ingest_order_lines_job(spark, odd_dir).collect())
    assert got == want


def test_target_labels_and_calendar_targets(spark, odd_dir, odd):
    targets = odd["sales_targets"]
    years = Counter(d.year for d in (strict(h["order_date"]) for h in odd["order_headers"]) if d is not None)
    modal = min(years, key=lambda y: (-years[y], y)) if years else None
    labels = Counter(t["month_label"] for t in targets)
    got = {r[0]: tuple(r[1:]) for r in feed_audits.target_labels_report(spark, odd_dir).collect()}
    for label, n in labels.items():
        cal = calendar_label(label)
        assert got[label] == (first_number(label), cal[0] if cal else None, cal[1] if cal else None, n)
    want = Counter()
    for t in targets:
        cal = calendar_label(t["month_label"])
        if cal:
            year, month = cal
        else:
            month = first_number(t["month_label"])
            year = modal if month is not None else None
        want[(year, month, t["category"], t["target"])] += 1
    got = Counter(tuple(r) for r in feed_audits.sales_targets_calendar_table(spark, odd_dir).collect())
    assert got == want


def test_build_star_counts(spark, odd_dir, odd):
    headers, lines = odd["order_headers"], odd["order_lines"]
    parsed = [lenient(h["order_date"]) for h in headers]
    counts = Counter(d for d in parsed if d is not None)
    fill = min(counts, key=lambda d: (-counts[d], d)) if counts else dt.date(2018, 1, 1)
    per_order_lines = Counter(l["order_id"] for l in lines if l["order_id"] is not None)
    want = {
        "dim_customers": len({(h["customer_name"], h["state"], h["city"]) for h in headers}),
        "dim_products": len({(l["category"], l["sub_category"]) for l in lines}),
        "dim_date": len({p or fill for p in parsed}),
        "fact_orders": sum(per_order_lines[h["order_id"]] for h in headers if h["order_id"] is not None),
        "fact_sales_targets": len(odd["sales_targets"]),
    }
    assert {r[0]: r[1] for r in loads.build_star_job(spark, odd_dir).collect()} == want


def test_customer_name_variants(spark, odd_dir, odd):
    groups = {}
    for h in odd["order_headers"]:
        if None in (h["customer_name"], h["state"], h["city"]):
            continue
        key = (unicodedata.normalize("NFC", h["customer_name"]).strip().lower(), h["state"], h["city"])
        spell, rows = groups.setdefault(key, (set(), [0]))
        spell.add(h["customer_name"])
        rows[0] += 1
    want = {k: (len(s), r[0]) for k, (s, r) in groups.items() if len(s) >= 2}
    got = {tuple(r[:3]): (r[3], r[4]) for r in feed_audits.customer_name_variants_report(spark, odd_dir).collect()}
    assert got == want


def test_rebuild_keeps_stored_ids(spark, odd_dir, odd):
    stored = {}
    for c in odd["customer_keys"]:
        key = (c["customer_name"], c["state"], c["city"])
        stored[key] = min(stored.get(key, c["customer_id"]), c["customer_id"])
    kept = [h for h in odd["order_headers"] if strict(h["order_date"]) is not None]
    unseen = sorted(
        {(h["customer_name"], h["state"], h["city"]) for h in kept} - set(stored),
        key=lambda k: tuple((v is not None, v or "") for v in k),
    )
    ids = dict(stored)
    top = max(stored.values())
    for i, k in enumerate(unseen, start=1):
        ids[k] = top + i
    fact = loads.rebuild_with_stored_keys_job(spark, odd_dir).collect()
    per_order_lines = Counter(l["order_id"] for l in odd["order_lines"] if l["order_id"] is not None)
    assert len(fact) == sum(per_order_lines[h["order_id"]] for h in kept if h["order_id"] is not None)
    want = Counter()
    for h in kept:
        if h["order_id"] is not None:
            want[(h["order_id"], ids[(h["customer_name"], h["state"], h["city"])])] += per_order_lines[h["order_id"]]
    assert Counter((r["order_id"], r["customer_id"]) for r in fact) == +want


def test_refresh_and_models_report_their_tables(spark, sf_small):
    reports_ = {r[0]: (r[1], r[2]) for r in loads.refresh_reports_job(spark, sf_small).collect()}
    assert reports_["monthly_revenue_view"] == (first_load.monthly_revenue_report(spark, sf_small).count(), "Refreshed after ETL load")
    assert reports_["top_customers_view"][0] == first_load.top_customers_report(spark, sf_small).count()
    models = {r[0]: (r[1], r[2]) for r in loads.build_models_job(spark, sf_small).collect()}
    n = first_load.stg_fact_orders_table(spark, sf_small).count()
    assert models == {"stg_fact_orders": ("table", n), "top_revenue": ("view", n)}


def test_current_headers_merge_is_idempotent(spark, odd_dir):
    from starledger.operators import audits
    from starledger.plans.inputs import RawInputs

    headers = RawInputs.from_folder(spark, odd_dir).order_headers
    once = audits.merge_current_headers(None, headers)
    twice = audits.merge_current_headers(once, once)
    with_old_copy = audits.merge_current_headers(once, headers.limit(50))
    rows = Counter(map(tuple, once.collect()))
    assert Counter(map(tuple, twice.collect())) == rows
    assert Counter(map(tuple, with_old_copy.collect())) == rows


def _watermark(odd):
    marks = [t["last_load_date"] for t in odd["load_tracker"]]
    return max(marks) if marks else dt.datetime(1900, 1, 1)


def test_incremental_keys(spark, odd_dir, odd):
    w = _watermark(odd)
    batch = [h for h in odd["order_headers"]
             if strict(h["order_date"]) is not None and dt.datetime.combine(strict(h["order_date"]), dt.time()) > w]
    batch_ids = {h["order_id"] for h in batch if h["order_id"] is not None}
    batch_lines = [l for l in odd["order_lines"] if l["order_id"] in batch_ids]
    next_batch = max(t["batch_id"] for t in odd["load_tracker"]) + 1

    stored_p = {(p["category"], p["sub_category"]) for p in odd["product_keys"]}
    unseen_p = sorted({(l["category"], l["sub_category"]) for l in batch_lines} - stored_p,
                      key=lambda k: tuple((v is not None, v or "") for v in k))
    top = max(p["product_id"] for p in odd["product_keys"])
    want_new = {k: top + i for i, k in enumerate(unseen_p, start=1)}
    products = loads.upsert_product_dim_job(spark, odd_dir).collect()
    got_new = {(r["category"], r["sub_category"]): r["product_id"] for r in products if r["batch_id"] == next_batch}
    assert got_new == want_new
    assert len(products) == len(odd["product_keys"]) + len(want_new)

    fact = loads.resolve_fact_keys_job(spark, odd_dir).collect()
    per_order = Counter(l["order_id"] for l in batch_lines)
    assert len(fact) == sum(per_order[h["order_id"]] for h in batch if h["order_id"] is not None)
    customers = {r["customer_id"] for r in loads.upsert_customer_dim_job(spark, odd_dir).collect()}
    product_ids = {r["product_id"] for r in products}
    assert all(r["customer_id"] in customers and r["product_id"] in product_ids for r in fact)


def test_product_spelling_variants(spark, odd_dir, odd):
    groups = {}
    for l in odd["order_lines"]:
        if l["category"] is None or l["sub_category"] is None:
            continue
        key = (l["category"].strip().lower(), l["sub_category"].strip().lower())
        spell, rows = groups.setdefault(key, (set(), [0]))
        spell.add((l["category"], l["sub_category"]))
        rows[0] += 1
    want = {k: (len(s), r[0]) for k, (s, r) in groups.items() if len(s) >= 2}
    got = {tuple(r[:2]): (r[2], r[3]) for r in feed_audits.product_spelling_variants_report(spark, odd_dir).collect()}
    assert got == want


def test_target_vs_actual(spark, odd_dir, odd):
    from decimal import Decimal

    kept = [h for h in odd["order_headers"] if strict(h["order_date"]) is not None and h["order_id"] is not None]
    lines_by_order = {}
    for l in odd["order_lines"]:
        lines_by_order.setdefault(l["order_id"], []).append(l)
    actual = {}
    for h in kept:
        d = strict(h["order_date"])
        for l in lines_by_order.get(h["order_id"], []):
            key = (d.year, d.month, l["category"] and l["category"].strip().lower())
            rev, n = actual.get(key, (Decimal(0), 0))
            actual[key] = (rev + (l["amount"] or 0), n + 1)
    years = Counter(strict(h["order_date"]).year for h in odd["order_headers"] if strict(h["order_date"]) is not None)
    modal = min(years, key=lambda y: (-years[y], y))
    goals = {}
    for t in odd["sales_targets"]:
        cal = calendar_label(t["month_label"])
        month = cal[1] if cal else first_number(t["month_label"])
        year = cal[0] if cal else (modal if month is not None else None)
        key = (year, month, t["category"] and t["category"].strip().lower())
        goals.setdefault(key, set())
        if t["target"] is not None:
            goals[key].add(t["target"])
    got = {tuple(r[:3]): r for r in first_load.target_vs_actual_report(spark, odd_dir).collect()}
    assert set(got) == set(actual) | set(goals)
    for key, r in got.items():
        rev, n = actual.get(key, (Decimal(0), 0))
        assert r["actual_revenue"] == rev and r["lines"] == n
        targets = goals.get(key, set())
        assert r["target"] == (max(targets) if targets else None)
        assert r["target_versions"] == len(targets)
