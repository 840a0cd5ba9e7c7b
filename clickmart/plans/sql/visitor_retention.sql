, weeks AS (
    SELECT DISTINCT visitor_id, date_trunc('week', event_date)::DATE AS week
    FROM stg_events WHERE visitor_id IS NOT NULL AND event_date IS NOT NULL
),
cohorts AS (SELECT visitor_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT cohort_week, week, count(*) AS visitors FROM weeks JOIN cohorts USING (visitor_id) GROUP BY 1, 2)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, visitors, cohort_size,
       visitors / cohort_size AS retention
FROM active JOIN sizes USING (cohort_week)
