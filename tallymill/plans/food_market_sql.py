"""DuckDB SQL implementations of the food market reports."""


def _collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '[[:space:]]+', ' ', 'g'), ' ')"


def _normalise_text(text: str) -> str:
    return _collapse_whitespace(f"lower({text})")


def _extract_text(html: str) -> str:
    return _normalise_text(f"regexp_replace({html}, '<[^>]*>', '', 'g')")


def _unescape_html(text: str) -> str:
    return _collapse_whitespace(
        f"""({text}).replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&copy;', '©').replace('&middot;', '·').replace('&amp;', '&')"""
    )


_OUTLETS_CTE = f"""
distinct_outlets AS (
    SELECT *, count(*) OVER same AS registrations FROM eateries
    WINDOW same AS (PARTITION BY {_normalise_text("outlet_name")}, {_normalise_text("address")},
                    CASE WHEN outlet_name IS NULL OR address IS NULL THEN outlet_id END)
    QUALIFY outlet_id = min(outlet_id) OVER same
)"""

_GUIDE_CTE = f"""
guide AS (
    SELECT page_id, fetched_at, {_extract_text("regexp_extract(html, '(?s)<h1>(.*?)</h1>', 1)")} AS street,
           list_transform(regexp_extract_all(html, '(?s)<li class="district">(.*?)</li>', 1),
                          lambda item: {_extract_text("item")}) AS items
    FROM street_pages WHERE http_status = 200
)"""

EATERY_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           null_count / nullif(row_count, 0) AS null_share, count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
    FROM eateries"""
    for name in "outlet_id outlet_name outlet_type is_chain address seats avg_bill rating".split()
)

EATERY_DEDUPLICATE = f"""
WITH {_OUTLETS_CTE}
SELECT outlet_id, outlet_name, address, outlet_type, seats, registrations FROM distinct_outlets
"""

EATERY_FILL_MISSING = """
SELECT outlet_id,
       coalesce(e.seats, median(e.seats) OVER alike, median(e.seats) OVER ()) AS seats,
       coalesce(e.avg_bill, median(e.avg_bill::DOUBLE) OVER alike, median(e.avg_bill::DOUBLE) OVER ())
           AS avg_bill,
       coalesce(is_chain, false) AS is_chain,
       e.seats IS NULL AS seats_missing, e.avg_bill IS NULL AS bill_missing
FROM eateries e WINDOW alike AS (PARTITION BY outlet_type)
"""

EATERY_SEATS_BOX_PLOT = """
WITH fenced AS (
    SELECT coalesce(outlet_type, 'unknown') AS kind, seats,
           quantile_cont(seats, [0.25, 0.5, 0.75]) OVER (PARTITION BY kind) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM eateries WHERE seats IS NOT NULL
)
SELECT kind AS outlet_type, count(*) AS outlets, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(seats) FILTER (seats >= low) AS low_whisker,
       max(seats) FILTER (seats <= high) AS high_whisker,
       count(*) FILTER (seats < low) AS low_outliers, count(*) FILTER (seats > high) AS high_outliers
FROM fenced GROUP BY kind, q
"""

EATERY_TYPE_SHARES = """
WITH counts AS (
    SELECT coalesce(outlet_type, 'unknown') AS outlet_type,
           CASE is_chain WHEN true THEN 'chain' WHEN false THEN 'independent' ELSE 'unknown' END
               AS ownership,
           count(*) AS outlets
    FROM eateries GROUP BY 1, 2
)
SELECT *, outlets / sum(outlets) OVER () AS share_of_market,
       outlets / sum(outlets) OVER (PARTITION BY outlet_type) AS share_of_type,
       outlets / sum(outlets) OVER (PARTITION BY ownership) AS share_of_ownership
FROM counts
"""

EATERY_TOP_CHAINS = f"""
WITH chains AS (
    SELECT coalesce(outlet_type, 'unknown') AS outlet_type, {_normalise_text("outlet_name")} AS chain,
           count(*) AS outlets, avg(seats) AS mean_seats, avg(rating) AS mean_rating
    FROM eateries WHERE is_chain AND outlet_name IS NOT NULL GROUP BY 1, 2
)
SELECT outlet_type, chain,
       row_number() OVER (PARTITION BY outlet_type ORDER BY outlets DESC, chain)::INT AS place,
       outlets, mean_seats, mean_rating
FROM chains QUALIFY place <= 10
"""

_TITLE_PATTERN = r"'(?is)<title(?:[\s/][^>]*)?>(.*?)</title\s*>'"
_HIDDEN_HTML_PATTERN = r"'(?is)<!--.*?-->|<script(?:[\s/][^>]*)?>.*?</script\s*>|<style(?:[\s/][^>]*)?>.*?</style\s*>'"

WEB_PAGE_PARSE = rf"""
SELECT page_id,
       lower(regexp_extract_all(url, '://([^/?#:]*)', 1)[1]) AS host,
       {_unescape_html(f"regexp_extract_all(shown, {_TITLE_PATTERN}, 1)[1]")} AS title,
       regexp_extract_all(shown, '(?i)<a\s(?:[^>]*?\s)??href\s*=\s*"([^"]*)"', 1) AS links,
       {_unescape_html(f"regexp_replace(regexp_replace(shown, {_TITLE_PATTERN}, ' '), '<[^>]*>', ' ', 'g')")}
           AS visible_text
FROM (SELECT *, regexp_replace(html, {_HIDDEN_HTML_PATTERN}, ' ', 'g') AS shown FROM pages)
"""

_LATEST_PAGES_CTE = f"""{_GUIDE_CTE},
latest AS (
    SELECT *, list_filter(items, lambda item: item <> '') AS listed
    FROM guide WHERE street <> '' AND len(listed) > 0
    QUALIFY row_number() OVER (PARTITION BY street ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

_OUTLET_STREETS_CTE = f"""{_OUTLETS_CTE},
located AS (
    SELECT *, list_filter(list_transform(split(address, ','), lambda piece: {_normalise_text("piece")}),
                          lambda piece: regexp_matches(piece, ' (street|avenue|lane)$'))[1] AS street
    FROM distinct_outlets
)"""

STREET_DIRECTORY_PARSE = f"""
WITH {_LATEST_PAGES_CTE}
SELECT DISTINCT street, district, district = listed[1] AS is_main, page_id, fetched_at
FROM (SELECT *, unnest(listed) AS district FROM latest)
"""

EATERY_TOP_STREETS = f"""
WITH {_OUTLET_STREETS_CTE}, {_LATEST_PAGES_CTE}
SELECT street, count(*) AS outlets,
       list_filter(listed, lambda district, i: list_position(listed, district) = i) AS districts
FROM located LEFT JOIN latest USING (street) WHERE street IS NOT NULL
GROUP BY street, listed ORDER BY outlets DESC, street LIMIT 10
"""

FOOD_MARKET_STUDY = f"""
WITH {_OUTLET_STREETS_CTE}, {_GUIDE_CTE},
directory AS (
    SELECT street, items[1] AS main_district FROM guide WHERE street <> '' AND items[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY street ORDER BY fetched_at DESC, page_id DESC) = 1
),
cells AS (
    SELECT coalesce(main_district, 'unknown') AS district,
           coalesce(outlet_type, 'unknown') AS outlet_type, count(*) AS outlets,
           count(*) FILTER (is_chain) / count(*) AS chain_share,
           median(seats) AS median_seats, avg(avg_bill) AS mean_bill
    FROM located LEFT JOIN directory USING (street) GROUP BY 1, 2
)
SELECT *, outlets / sum(outlets) OVER (PARTITION BY district) AS district_share FROM cells
"""
