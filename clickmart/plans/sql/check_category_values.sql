SELECT itemid AS item_id, value, ingestion_date
FROM item_properties
WHERE property = 'categoryid' AND value IS NOT NULL AND value <> ''
  AND NOT (regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
