"""Jobs against their DuckDB reference SQL, compared as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from shelfwatch.plans import posts, stored, captured
from shelfwatch.plans.reference import reference_sql

TABLES = ["storefronts", "search_terms", "brand_list", "stored_listings", "shop_pages", "social_pages", "post_sheet"]

JOBS = {
    "normalize_missing": stored.normalize_missing,
    "parse_prices": stored.parse_prices,
    "fill_list_price": stored.fill_list_price,
    "tag_relevance": stored.tag_relevance,
    "tag_brand": stored.tag_brand,
    "strip_quantity": stored.strip_quantity,
    "split_at_first_digit": stored.split_at_first_digit,
    "split_pack_size": stored.split_pack_size,
    "filter_comparable": stored.filter_comparable,
    "distinct_listings": stored.distinct_listings,
    "load_stored_snapshot": stored.load_stored_snapshot,
    "stamp_report_window": stored.stamp_report_window,
    "change_log": stored.change_log,
    "keyword_summary": stored.keyword_summary,
    "change_summary": stored.change_summary,
    "run_counts": stored.run_counts,
    "post_headlines": posts.post_headlines,
    "post_realerts": posts.post_realerts,
    "page_post_activity": posts.page_post_activity,
    "load_post_history": posts.load_post_history,
    "capture_coverage": captured.capture_coverage,
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, request, folder, name):
    root = str(request.getfixturevalue("odd_dir") if folder == "odd" else data_dir / folder)
    df = JOBS[name](spark, root)
    con = _duck(root)
    result = con.execute(reference_sql()[name])
    expected_cols = [d[0] for d in result.description]
    expected = _bag(result.fetchall())
    assert df.columns == expected_cols
    got = _bag(tuple(r) for r in df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"{name}: {len(missing)} missing, e.g. {list(missing)[:2]}; " \
                                      f"{len(extra)} extra, e.g. {list(extra)[:2]}"
