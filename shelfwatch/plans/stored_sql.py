"""DuckDB reference SQL for the jobs on stored sheets, post history and capture metadata.

Each constant computes what the job of the same name (lower case, without
``_SQL``) returns, over the input tables registered as views under their own
names.  The tests run both and compare rows as multisets.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it, as an RE2 class body.
WS = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN ('', 'nan') THEN NULL ELSE {col} END"


def _money(col: str) -> str:
    cleaned = _strip(f"replace({_missing(col)}, ',', '')")
    return (f"CASE WHEN regexp_full_match({cleaned}, '[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({cleaned} AS DECIMAL(12,2)) END")


_UNITS = [
    "grams|gram|gm|kg|k.g|g|oz",
    "liters|litres|litre|liter|ltr.|ltr|L|ml",
    "pieces|piece|pcs|pc|ps|pics|pic|pes",
    "packs|pack|pair|ply|boxes|box|sachets|sachet|ton|inches|inch|sets|set|sheets|sheet|rolls|roll",
]


def _grammage(col: str) -> str:
    searched = f"regexp_replace({col}, '(?i)get', '', 'g')"
    hits = [f"nullif(regexp_extract({searched}, '(?is)[\\p{{Nd}}.+±]+[{WS}]*(?:{u})'), '')" for u in _UNITS]
    return f"coalesce({', '.join(hits)}, 'not found')"


def _basepack(col: str, grammage: str) -> str:
    return _strip(f"regexp_replace(replace({col}, {grammage}, ''), ' +', ' ', 'g')")


NORMALIZE_MISSING_SQL = f"""
SELECT retailer, snapshot_date, {_missing('keyword')} AS keyword, {_missing('sku')} AS sku,
       {_missing('quantity')} AS quantity, {_missing('price')} AS price,
       {_missing('price_if_discounted')} AS price_if_discounted, {_missing('current_price')} AS current_price,
       {_missing('original_price')} AS original_price, {_missing('offer')} AS offer,
       {_missing('rating')} AS rating, {_missing('reviews')} AS reviews, in_mall, in_mart, pg_no, position,
       {_missing('relevance')} AS relevance, {_missing('brand')} AS brand, {_missing('report_time')} AS report_time
FROM stored_listings
"""

PARSE_PRICES_SQL = f"""
SELECT retailer, snapshot_date, keyword, sku, position, pg_no,
       {_money('price')} AS price_num, {_money('price_if_discounted')} AS discounted_num,
       {_money('current_price')} AS current_num, {_money('original_price')} AS original_num
FROM stored_listings
"""

FILL_LIST_PRICE_SQL = f"""
SELECT s.retailer, s.snapshot_date, s.keyword, s.sku, s.position,
       coalesce({_money('s.original_price')}, {_money('s.current_price')}) AS list_price,
       {_money('s.current_price')} AS offer_price
FROM stored_listings s JOIN storefronts f USING (retailer)
WHERE f.layout IN ('marketplace', 'darkstore')
"""

_KEYWORD_PATTERN = ("'(?s)' || array_to_string(list_transform(string_split(replace(keyword, ' ', ''), ''), "
                    "lambda c: regexp_escape(c)), '.*')")

TAG_RELEVANCE_SQL = f"""
SELECT retailer, snapshot_date, keyword, sku, position,
       CASE WHEN sku IS NULL OR sku IN ('', 'nan') THEN NULL
            WHEN replace(keyword, ' ', '') = '' THEN 'relevant'
            WHEN regexp_matches(lower(sku), {_KEYWORD_PATTERN}) THEN 'relevant'
            ELSE 'irrelevant' END AS relevance
FROM stored_listings
"""

TAG_BRAND_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM stored_listings),
words AS (
  SELECT priority, brand, list_filter(regexp_split_to_array(brand, '\\s+'), lambda x: x <> '') AS w FROM brand_list
),
rules AS (SELECT priority, brand, lower(w[1]) AS w1, lower(coalesce(w[2], '')) AS w2 FROM words),
hits AS (
  SELECT r.rid, arg_max(b.brand, b.priority) AS brand
  FROM rows r JOIN rules b
    ON r.sku IS NOT NULL AND r.sku NOT IN ('', 'nan')
   AND contains(lower(r.sku), b.w1 || ' ') AND contains(lower(r.sku), b.w2)
  GROUP BY r.rid
)
SELECT r.retailer, r.snapshot_date, r.keyword, r.sku, r.position, h.brand
FROM rows r LEFT JOIN hits h USING (rid)
"""

STRIP_QUANTITY_SQL = f"""
SELECT s.retailer, s.snapshot_date, s.keyword, s.sku, {_missing('s.quantity')} AS grammage,
       {_strip(f"CASE WHEN {_missing('s.quantity')} IS NULL THEN s.sku ELSE replace(s.sku, s.quantity, '') END")}
         AS basepack
FROM stored_listings s JOIN storefronts f USING (retailer)
WHERE f.layout = 'grocery' AND s.sku IS NOT NULL AND s.sku NOT IN ('', 'nan')
"""

SPLIT_AT_FIRST_DIGIT_SQL = """
WITH rows AS (
  SELECT s.retailer, s.snapshot_date, s.keyword, s.sku, regexp_extract(s.sku, '^[^\\p{Nd}]*') AS prefix
  FROM stored_listings s JOIN storefronts f USING (retailer)
  WHERE f.layout = 'marketplace' AND s.sku IS NOT NULL AND s.sku NOT IN ('', 'nan')
)
SELECT retailer, snapshot_date, keyword, sku, prefix AS first_basepack,
       CASE WHEN prefix = '' OR prefix = sku THEN ''
            ELSE split_part(substr(sku, length(prefix) + 1), prefix, 1) END AS first_grammage
FROM rows
"""

SPLIT_PACK_SIZE_SQL = f"""
WITH rows AS (
  SELECT s.retailer, s.snapshot_date, s.keyword, s.sku, {_grammage('s.sku')} AS grammage
  FROM stored_listings s JOIN storefronts f USING (retailer)
  WHERE f.layout IN ('marketplace', 'darkstore') AND s.sku IS NOT NULL AND s.sku NOT IN ('', 'nan')
)
SELECT retailer, snapshot_date, keyword, sku, grammage, {_basepack('sku', 'grammage')} AS basepack FROM rows
"""

COMPARABLE_CTE = f"""
norm AS (
  SELECT s.retailer, s.snapshot_date, s.keyword, {_missing('s.sku')} AS sku, {_missing('s.quantity')} AS quantity,
         s.price, s.price_if_discounted, s.current_price, s.original_price, {_missing('s.relevance')} AS relevance,
         {_missing('s.brand')} AS brand, {_missing('s.report_time')} AS report_time, f.layout
  FROM stored_listings s JOIN storefronts f USING (retailer)
),
shaped AS (
  SELECT retailer, snapshot_date, keyword, sku, quantity, layout, relevance, brand,
         CASE WHEN layout = 'grocery' THEN quantity ELSE {_grammage('sku')} END AS grammage,
         CASE WHEN layout = 'grocery' THEN {_money('price')}
              ELSE coalesce({_money('original_price')}, {_money('current_price')}) END AS list_price,
         CASE WHEN layout = 'grocery' THEN {_money('price_if_discounted')}
              ELSE {_money('current_price')} END AS offer_price,
         CASE WHEN regexp_full_match(report_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(report_time AS TIMESTAMP) END AS report_time
  FROM norm
),
comparable AS (
  SELECT retailer, snapshot_date, keyword, sku,
         CASE WHEN layout = 'grocery'
              THEN {_strip("CASE WHEN quantity IS NULL THEN sku ELSE replace(sku, quantity, '') END")}
              ELSE {_basepack('sku', 'grammage')} END AS basepack,
         grammage, list_price, offer_price, brand, report_time, layout
  FROM shaped
  WHERE sku IS NOT NULL
    AND (CASE WHEN layout = 'grocery' THEN list_price ELSE offer_price END) IS NOT NULL
    AND (layout = 'darkstore' OR relevance = 'relevant')
)"""

SNAPSHOT_COLS = "retailer, snapshot_date, keyword, sku, basepack, grammage, list_price, offer_price, brand, report_time"

FILTER_COMPARABLE_SQL = f"WITH {COMPARABLE_CTE}\nSELECT {SNAPSHOT_COLS} FROM comparable"

DISTINCT_CTE = f"""{COMPARABLE_CTE},
listing AS (
  SELECT {SNAPSHOT_COLS}, layout FROM comparable WHERE layout = 'grocery'
  UNION ALL
  SELECT DISTINCT {SNAPSHOT_COLS}, layout FROM comparable WHERE layout <> 'grocery'
)"""

DISTINCT_LISTINGS_SQL = f"WITH {DISTINCT_CTE}\nSELECT {SNAPSHOT_COLS} FROM listing"

SIDES_CTE = f"""{DISTINCT_CTE},
dates AS (SELECT DISTINCT retailer, snapshot_date FROM listing),
ranked AS (SELECT retailer, snapshot_date,
                  row_number() OVER (PARTITION BY retailer ORDER BY snapshot_date DESC) AS rk FROM dates),
pairs AS (SELECT retailer, max(CASE WHEN rk = 2 THEN snapshot_date END) AS previous_date,
                 max(CASE WHEN rk = 1 THEN snapshot_date END) AS present_date
          FROM ranked GROUP BY retailer HAVING count(*) >= 2),
prev AS (SELECT l.* FROM listing l JOIN pairs p ON l.retailer = p.retailer AND l.snapshot_date = p.previous_date),
pres AS (SELECT l.* FROM listing l JOIN pairs p ON l.retailer = p.retailer AND l.snapshot_date = p.present_date),
win AS (SELECT p.retailer, p.previous_date, p.present_date,
               (SELECT min(report_time) FROM prev WHERE prev.retailer = p.retailer) AS report_time_from,
               (SELECT max(report_time) FROM pres WHERE pres.retailer = p.retailer) AS report_time_to
        FROM pairs p)"""

STAMP_REPORT_WINDOW_SQL = f"WITH {SIDES_CTE}\nSELECT retailer, previous_date, present_date, report_time_from, report_time_to FROM win"

_MONEY_TEXT = "CAST(CAST({} AS DECIMAL(12,2)) AS VARCHAR)"

CHANGES_CTE = f"""{SIDES_CTE},
price_rows AS (
  SELECT b.retailer, b.keyword, b.basepack, b.grammage, 'price' AS attr_changed,
         {_MONEY_TEXT.format('a.list_price')} AS attr_prev, {_MONEY_TEXT.format('b.list_price')} AS attr_now,
         b.brand, b.report_time AS report_time_to, b.layout
  FROM prev a JOIN pres b ON a.retailer = b.retailer AND a.keyword = b.keyword AND a.basepack = b.basepack
                         AND a.grammage = b.grammage
  WHERE a.list_price <> b.list_price
),
offer_rows AS (
  SELECT b.retailer, b.keyword, b.basepack, b.grammage, 'offer price' AS attr_changed,
         coalesce({_MONEY_TEXT.format('a.offer_price')}, '') AS attr_prev,
         coalesce({_MONEY_TEXT.format('b.offer_price')}, '') AS attr_now,
         b.brand, b.report_time AS report_time_to, b.layout
  FROM prev a JOIN pres b ON a.retailer = b.retailer AND a.keyword = b.keyword AND a.basepack = b.basepack
                         AND a.grammage = b.grammage
  WHERE a.offer_price IS DISTINCT FROM b.offer_price
),
size_rows AS (
  SELECT b.retailer, b.keyword, b.basepack, b.grammage, 'grammage' AS attr_changed,
         coalesce(a.grammage, '') AS attr_prev, coalesce(b.grammage, '') AS attr_now,
         b.brand, b.report_time AS report_time_to, b.layout
  FROM prev a JOIN pres b ON a.retailer = b.retailer AND a.keyword = b.keyword AND a.basepack = b.basepack
                         AND a.list_price = b.list_price
  WHERE a.grammage IS DISTINCT FROM b.grammage
),
new_rows AS (
  SELECT b.retailer, b.keyword, b.basepack, b.grammage, 'new in results' AS attr_changed, '-' AS attr_prev,
         '-' AS attr_now, b.brand, b.report_time AS report_time_to, b.layout
  FROM pres b
  WHERE NOT EXISTS (SELECT 1 FROM prev a WHERE a.retailer = b.retailer
                    AND a.basepack IS NOT DISTINCT FROM b.basepack AND a.grammage IS NOT DISTINCT FROM b.grammage)
),
dropped_rows AS (
  SELECT a.retailer, a.keyword, a.basepack, a.grammage, 'dropped from results' AS attr_changed, '-' AS attr_prev,
         '-' AS attr_now, a.brand, w.report_time_to, a.layout
  FROM prev a JOIN win w ON a.retailer = w.retailer
  WHERE NOT EXISTS (SELECT 1 FROM pres b WHERE a.retailer = b.retailer
                    AND a.basepack IS NOT DISTINCT FROM b.basepack AND a.grammage IS NOT DISTINCT FROM b.grammage)
),
rules AS (
  SELECT * FROM price_rows WHERE layout = 'grocery'
  UNION ALL SELECT DISTINCT * FROM price_rows WHERE layout <> 'grocery'
  UNION ALL SELECT * FROM offer_rows WHERE layout = 'grocery'
  UNION ALL SELECT DISTINCT * FROM offer_rows WHERE layout <> 'grocery'
  UNION ALL SELECT * FROM size_rows WHERE layout = 'grocery'
  UNION ALL SELECT DISTINCT * FROM size_rows WHERE layout <> 'grocery'
  UNION ALL SELECT * FROM new_rows WHERE layout = 'grocery'
  UNION ALL SELECT DISTINCT * FROM new_rows WHERE layout <> 'grocery'
  UNION ALL SELECT * FROM dropped_rows WHERE layout = 'grocery'
  UNION ALL SELECT DISTINCT * FROM dropped_rows WHERE layout <> 'grocery'
),
log AS (
  SELECT r.retailer, r.keyword, r.basepack, r.grammage, r.attr_changed, r.attr_prev, r.attr_now, r.brand,
         w.report_time_from, r.report_time_to
  FROM rules r JOIN win w ON r.retailer = w.retailer
)"""

CHANGE_LOG_SQL = f"WITH {CHANGES_CTE}\nSELECT * FROM log"

KEYWORD_SUMMARY_SQL = f"""WITH {CHANGES_CTE}
SELECT retailer, keyword, attr_changed, CAST(count(*) FILTER (WHERE brand IS NOT NULL) AS BIGINT) AS changes_own,
       CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS changes_other
FROM log GROUP BY retailer, keyword, attr_changed"""

CHANGE_SUMMARY_SQL = f"""WITH {CHANGES_CTE}
SELECT retailer, attr_changed, CAST(count(*) FILTER (WHERE brand IS NOT NULL) AS BIGINT) AS changes_own,
       CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS changes_other,
       max(report_time_from) AS reporting_from, max(report_time_to) AS reporting_till
FROM log GROUP BY retailer, attr_changed"""

RUN_COUNTS_SQL = f"""WITH {CHANGES_CTE}
SELECT 'changes' AS measure, f.retailer AS name, CAST(count(l.retailer) AS BIGINT) AS n
FROM storefronts f LEFT JOIN log l ON l.retailer = f.retailer GROUP BY f.retailer
UNION ALL
SELECT 'history_posts', page_url, CAST(count(*) AS BIGINT) FROM post_sheet GROUP BY page_url
UNION ALL
SELECT 'new_posts', page_url, CAST(count(*) FILTER (WHERE if_new = 1) AS BIGINT) FROM post_sheet GROUP BY page_url"""

LOAD_STORED_SNAPSHOT_SQL = NORMALIZE_MISSING_SQL.replace(
    "FROM stored_listings",
    """FROM stored_listings s
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stored_listings t
                       WHERE t.retailer = s.retailer AND t.snapshot_date < DATE '2026-09-21')""")

POST_HEADLINES_SQL = """
SELECT page_url, post_url, post_text,
       CASE WHEN length(post_text) < 65 THEN post_text ELSE substr(post_text, 1, 65) || ' ...' END AS headline
FROM post_sheet
"""

POST_REALERTS_SQL = """
SELECT page_url, post_text, CAST(count(DISTINCT post_date_refined) AS BIGINT) AS n_dates,
       min(post_date_refined) AS first_date, max(post_date_refined) AS last_date,
       CAST(count(*) AS BIGINT) AS n_rows, min(report_time) AS first_report
FROM post_sheet GROUP BY page_url, post_text HAVING count(DISTINCT post_date_refined) >= 2
"""

PAGE_POST_ACTIVITY_SQL = """
SELECT page_url, CAST(date_trunc('week', post_date_refined) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT post_url) AS BIGINT) AS n_posts, CAST(count(*) FILTER (WHERE if_new = 1) AS BIGINT) AS n_flagged
FROM post_sheet WHERE post_date_refined IS NOT NULL GROUP BY ALL
"""

LOAD_POST_HISTORY_SQL = """
SELECT post_text, post_date, post_date_refined, post_url, page, page_url, if_new, report_time FROM post_sheet
"""

CAPTURE_COVERAGE_SQL = """
WITH runs AS (
  SELECT p.retailer, p.snapshot_date, f.layout,
         CAST(count(*) FILTER (WHERE CAST(p.captured_at AS DATE) > p.snapshot_date) AS BIGINT) AS late
  FROM shop_pages p JOIN storefronts f USING (retailer) GROUP BY ALL
),
terms AS (SELECT DISTINCT layout, keyword FROM search_terms),
hits AS (SELECT DISTINCT retailer, snapshot_date, keyword FROM shop_pages WHERE html IS NOT NULL AND html <> '')
SELECT r.retailer, r.snapshot_date, CAST(count(t.keyword) AS BIGINT) AS expected,
       CAST(count(h.keyword) AS BIGINT) AS captured,
       coalesce(list_sort(list(t.keyword) FILTER (WHERE h.keyword IS NULL AND t.keyword IS NOT NULL)), []) AS missing,
       r.late
FROM runs r LEFT JOIN terms t ON t.layout = r.layout
LEFT JOIN hits h ON h.retailer = r.retailer AND h.snapshot_date = r.snapshot_date AND h.keyword = t.keyword
GROUP BY r.retailer, r.snapshot_date, r.late
"""

REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
