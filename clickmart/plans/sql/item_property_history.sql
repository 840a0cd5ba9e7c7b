-- standalone
WITH observed AS (
    SELECT itemid, property, "timestamp" AS ts, max(value) AS value
    FROM item_properties WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
),
changed AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS opens
    FROM observed WINDOW w AS (PARTITION BY itemid, property ORDER BY ts)
)
SELECT itemid AS item_id, property, value, ts AS valid_from,
       lead(ts) OVER (PARTITION BY itemid, property ORDER BY ts) AS valid_to
FROM changed WHERE opens
