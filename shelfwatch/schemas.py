"""Declared schemas of the input tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": MONEY,
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

STOREFRONTS = _struct("retailer string, shop string, layout string, city string, listed_since date")
SEARCH_TERMS = _struct("layout string, keyword string, added_on date")
BRAND_LIST = _struct("priority int, brand string")
STORED_LISTINGS = _struct(
    "retailer string, snapshot_date date, keyword string, sku string, quantity string, price string, "
    "price_if_discounted string, current_price string, original_price string, offer string, rating string, "
    "reviews string, in_mall int, in_mart int, pg_no int, position int, relevance string, brand string, "
    "report_time string")
SHOP_PAGES = _struct(
    "capture_id bigint, retailer string, snapshot_date date, keyword string, pg_no int, page_url string, "
    "captured_at timestamp_ntz, html string")
SOCIAL_PAGES = _struct("capture_id bigint, page_url string, captured_at timestamp_ntz, html string")
POST_HISTORY = _struct(
    "post_text string, post_date string, post_date_refined date, post_url string, page string, "
    "page_url string, if_new int, report_time timestamp_ntz")

SNAPSHOT = _struct(
    "retailer string, snapshot_date date, keyword string, sku string, basepack string, grammage string, "
    "list_price money, offer_price money, brand string, report_time timestamp_ntz")
CHANGES = _struct(
    "retailer string, keyword string, basepack string, grammage string, attr_changed string, "
    "attr_prev string, attr_now string, brand string, report_time_from timestamp_ntz, "
    "report_time_to timestamp_ntz")
OUTBOX = _struct(
    "run_id string, kind string, topic string, subject string, item_count bigint, body_html string")

TABLES = {
    "storefronts": STOREFRONTS,
    "search_terms": SEARCH_TERMS,
    "brand_list": BRAND_LIST,
    "stored_listings": STORED_LISTINGS,
    "shop_pages": SHOP_PAGES,
    "social_pages": SOCIAL_PAGES,
    "post_sheet": POST_HISTORY,
}

SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()
CHANGE_COLUMNS = CHANGES.fieldNames()
HISTORY_COLUMNS = POST_HISTORY.fieldNames()
