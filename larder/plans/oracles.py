"""DuckDB SQL stating what the main jobs return, used to test them.

Tables are views named after the Parquet files of a tables folder. The SQL
follows the same rules as the jobs: the payload object or the message itself,
the whole ``after`` image else ``before``, the latest event per order by
(lsn, offset, partition), deletes removing the order.
"""

# Flat order events, one per distinct orders-topic record.
ORDER_EVENTS_CTE = r"""
WITH records AS (
    SELECT DISTINCT "partition", "offset", "value" FROM order_changes WHERE topic = 'kitchen.public.orders'
), texts AS (
    SELECT "partition", "offset", try(decode("value")) AS txt FROM records
), objects AS (
    SELECT "partition", "offset",
           CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS obj
    FROM texts
), payloads AS (
    SELECT "partition", "offset",
           CASE WHEN json_type(obj, '$.payload') = 'OBJECT' THEN json_extract(obj, '$.payload') ELSE obj END AS p
    FROM objects
), images AS (
    SELECT "partition", "offset", p ->> '$.op' AS op,
           CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract(p, '$.after') ELSE json_extract(p, '$.before') END AS img,
           TRY_CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS lsn,
           TRY_CAST(json_extract(p, '$.ts_ms') AS BIGINT) AS event_ts_ms
    FROM payloads
), events AS (
    SELECT "partition", "offset", op,
           TRY_CAST(json_extract(img, '$.id') AS BIGINT) AS order_id,
           TRY_CAST(json_extract(img, '$.customer_id') AS BIGINT) AS customer_id,
           TRY_CAST(json_extract(img, '$.restaurant_id') AS BIGINT) AS restaurant_id,
           TRY_CAST(json_extract(img, '$.menu_item_id') AS BIGINT) AS menu_item_id,
           TRY_CAST(json_extract(img, '$.quantity') AS INTEGER) AS quantity,
           img ->> '$.description' AS description,
           TRY_CAST(json_extract(img, '$.created_at') AS BIGINT) AS created_us,
           event_ts_ms, lsn
    FROM images
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) AS rn
    FROM events
    WHERE order_id IS NOT NULL AND op IN ('c', 'u', 'r', 'create', 'update', 'read', 'd')
), live AS (
    SELECT order_id, customer_id, restaurant_id, menu_item_id, quantity, description,
           CASE WHEN created_us IS NOT NULL
                THEN make_timestamp(created_us - ((created_us % 1000000) + 1000000) % 1000000) END AS created_at,
           lsn
    FROM ranked WHERE rn = 1 AND op <> 'd'
), named AS (
    SELECT l.*, e.name AS restaurant, e.category AS category
    FROM live l LEFT JOIN eateries e ON e.id = l.restaurant_id
)
"""

LIVE_ORDERS_STATE_SQL = ORDER_EVENTS_CTE + """
SELECT order_id, customer_id, restaurant_id, menu_item_id, quantity, description, created_at, lsn FROM live
"""

LIVE_ORDER_TOTAL_SQL = ORDER_EVENTS_CTE + "SELECT count(*)::BIGINT AS total_orders FROM live"

GOLD_BY_RESTAURANT_SQL = ORDER_EVENTS_CTE + """
SELECT restaurant, count(*)::BIGINT AS total_orders FROM named GROUP BY restaurant
"""

GOLD_BY_CATEGORY_SQL = ORDER_EVENTS_CTE + """
SELECT category, count(*)::BIGINT AS total_orders FROM named GROUP BY category
"""


def _top(column: str, k: int = 10) -> str:
    return ORDER_EVENTS_CTE + f"""
SELECT row_number() OVER (ORDER BY cnt DESC, name)::INTEGER AS position, name, cnt::BIGINT AS count
FROM (SELECT {column} AS name, count(*) AS cnt FROM named WHERE {column} IS NOT NULL GROUP BY {column})
ORDER BY cnt DESC, name LIMIT {k}
"""


TOP_RESTAURANTS_SQL = _top("restaurant")
TOP_CATEGORIES_SQL = _top("category")

DASHBOARD_KPIS_SQL = ORDER_EVENTS_CTE + """
SELECT count(*)::BIGINT AS total_orders,
       least(10, count(DISTINCT restaurant))::BIGINT AS restaurants,
       least(10, count(DISTINCT category))::BIGINT AS categories
FROM named
"""

OP_COUNTS_SQL = ORDER_EVENTS_CTE + 'SELECT op, count(*)::BIGINT AS "count" FROM events GROUP BY op'

DELETE_KEYS_SQL = ORDER_EVENTS_CTE + "SELECT DISTINCT order_id FROM events WHERE order_id IS NOT NULL AND op = 'd'"

DESCRIPTION_WORDS_CTE = ORDER_EVENTS_CTE + r""", words AS (
    SELECT unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{N}_]+')) AS word
    FROM live WHERE description IS NOT NULL
), counts AS (
    SELECT word, count(*)::BIGINT AS cnt FROM words
    WHERE regexp_full_match(word, '[a-z]+')
      AND word NOT IN ('and', 'the', 'please', 'with', 'no', 'add', 'make', 'it')
    GROUP BY word
)
"""

DESCRIPTION_WORD_COUNTS_SQL = DESCRIPTION_WORDS_CTE + 'SELECT word, cnt AS "count" FROM counts'

TOP_WORDS_SQL = DESCRIPTION_WORDS_CTE + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS position, word, cnt AS "count"
FROM counts ORDER BY cnt DESC, word LIMIT 20
"""

ORDER_DETAILS_SQL = """
SELECT o.id, c.name AS customer, r.name AS restaurant, m.name AS menu_item, o.quantity, o.description, o.created_at
FROM food_orders o
JOIN diners c ON c.id = o.customer_id
JOIN eateries r ON r.id = o.restaurant_id
JOIN dishes m ON m.id = o.menu_item_id
"""

LIST_RESTAURANTS_SQL = """
SELECT row_number() OVER (ORDER BY name, id)::BIGINT AS position, id, name, category FROM eateries
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'food_orders' AS table_name, id, 'customer_id' AS column_name, customer_id AS value FROM food_orders
 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM diners WHERE id IS NOT NULL)
UNION ALL
SELECT 'food_orders', id, 'restaurant_id', restaurant_id FROM food_orders
 WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM eateries WHERE id IS NOT NULL)
UNION ALL
SELECT 'food_orders', id, 'menu_item_id', menu_item_id FROM food_orders
 WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT id FROM dishes WHERE id IS NOT NULL)
UNION ALL
SELECT 'dishes', id, 'restaurant_id', restaurant_id FROM dishes
 WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM eateries WHERE id IS NOT NULL)
"""

SEARCH_TERM_REGEX = r"[\p{L}\p{N}_]+(?:['.’][\p{L}\p{N}_]+)*"
# The same pattern inside a SQL string literal.
_TERM_LITERAL = SEARCH_TERM_REGEX.replace("'", "''")

SEARCH_INDEX_CTE = ORDER_EVENTS_CTE + rf""", docs AS (
    SELECT n.order_id, c.name AS customer, n.restaurant, m.name AS menu_item, n.description
    FROM named n
    LEFT JOIN diners c ON c.id = n.customer_id
    LEFT JOIN dishes m ON m.id = n.menu_item_id
), analyzed AS (
    SELECT order_id, 'customer' AS field, regexp_extract_all(lower(customer), '{_TERM_LITERAL}') AS terms FROM docs WHERE customer IS NOT NULL
    UNION ALL
    SELECT order_id, 'menu_item', regexp_extract_all(lower(menu_item), '{_TERM_LITERAL}') FROM docs WHERE menu_item IS NOT NULL
    UNION ALL
    SELECT order_id, 'description', regexp_extract_all(lower(description), '{_TERM_LITERAL}') FROM docs WHERE description IS NOT NULL
    UNION ALL
    SELECT order_id, 'restaurant', [restaurant] FROM docs WHERE restaurant IS NOT NULL
), stats AS (
    SELECT field, count(*)::BIGINT AS n_docs, avg(len(terms))::DOUBLE AS avgdl FROM analyzed WHERE len(terms) > 0 GROUP BY field
), postings AS (
    SELECT field, term, order_id, count(*)::BIGINT AS tf, any_value(dl)::BIGINT AS dl
    FROM (SELECT field, order_id, len(terms) AS dl, unnest(terms) AS term FROM analyzed)
    GROUP BY field, term, order_id
)
"""

SEARCH_FIELD_STATS_SQL = SEARCH_INDEX_CTE + "SELECT field, n_docs, avgdl FROM stats"


def search_sql(q: str, k: int = 10) -> str:
    """Top-k BM25 hits of one query, as SQL over the index CTE."""
    quoted = q.replace("'", "''")
    return SEARCH_INDEX_CTE + rf""", qterms AS (
    SELECT f.field, t.term, count(*) AS qtf
    FROM (SELECT unnest(regexp_extract_all(lower('{quoted}'), '{_TERM_LITERAL}')) AS term) t,
         (SELECT unnest(['customer', 'menu_item', 'description']) AS field) f
    GROUP BY f.field, t.term
    UNION ALL
    SELECT 'restaurant', '{quoted}', 1
), dfs AS (
    SELECT field, term, count(*) AS df FROM postings GROUP BY field, term
), scored AS (
    SELECT p.order_id, p.field,
           sum(q.qtf * ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5))
               * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS fs
    FROM postings p
    JOIN qterms q ON q.field = p.field AND q.term = p.term
    JOIN dfs d ON d.field = p.field AND d.term = p.term
    JOIN stats s ON s.field = p.field
    GROUP BY p.order_id, p.field
), best AS (
    SELECT order_id, round(max(fs), 6) AS score FROM scored GROUP BY order_id
)
SELECT row_number() OVER (ORDER BY score DESC, order_id)::INTEGER AS position, order_id, score
FROM best WHERE trim('{quoted}') <> '' ORDER BY score DESC, order_id LIMIT {k}
"""


SEARCH_TOP10_SQL = search_sql("extra cheese")

RESTAURANT_DAILY_ORDERS_SQL = ORDER_EVENTS_CTE + """
SELECT restaurant, CAST(created_at AS DATE) AS created_date, count(*)::BIGINT AS orders
FROM named GROUP BY restaurant, CAST(created_at AS DATE)
"""

LIST_ORDERS_RECENT_SQL = """
SELECT row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id)::BIGINT AS position,
       o.id, c.name AS customer, r.name AS restaurant, m.name AS menu_item, o.quantity, o.description, o.created_at
FROM food_orders o
JOIN diners c ON c.id = o.customer_id
JOIN eateries r ON r.id = o.restaurant_id
JOIN dishes m ON m.id = o.menu_item_id
"""

DIMENSION_EXTRACT_READ_SQL = """
SELECT 'customer' AS kind, id, name, NULL::VARCHAR AS category FROM diners
UNION ALL SELECT 'restaurant', id, name, category FROM eateries
UNION ALL SELECT 'menu_item', id, name, NULL::VARCHAR FROM dishes
"""

SEARCH_RESTAURANT_EXACT_SQL = ORDER_EVENTS_CTE + """
SELECT order_id, restaurant FROM named WHERE restaurant = 'Lumbung Rasa'
"""

TIMESTAMP_ISO_TEXT_SQL = ORDER_EVENTS_CTE + """
SELECT order_id, strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created_at_iso FROM live
"""

SERVING_DELETE_SQL = ORDER_EVENTS_CTE + """
SELECT id AS order_id, customer_id, restaurant_id, menu_item_id, quantity, description, created_at
FROM food_orders
WHERE id NOT IN (SELECT order_id FROM events WHERE order_id IS NOT NULL AND op = 'd')
"""
