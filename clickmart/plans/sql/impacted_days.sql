SELECT ingestion_date, event_date, CAST(count(*) AS BIGINT) AS staged_events FROM stg_events GROUP BY 1, 2
