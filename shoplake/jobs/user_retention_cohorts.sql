, active AS (SELECT DISTINCT user_id, ingest_date FROM silver_events WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(ingest_date) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
newest AS (SELECT max(ingest_date) AS d FROM active),
grid AS (SELECT s.cohort_date, s.cohort_size, k.k AS day_offset FROM sizes s, newest n,
         LATERAL generate_series(0, n.d - s.cohort_date) AS k(k)),
hits AS (SELECT c.cohort_date, a.ingest_date - c.cohort_date AS day_offset, count(*) AS n
         FROM active a JOIN cohorts c USING (user_id) GROUP BY ALL)
SELECT g.cohort_date, CAST(g.day_offset AS INTEGER) AS day_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(h.n, 0) AS BIGINT) AS active_users, coalesce(h.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN hits h ON h.cohort_date = g.cohort_date AND h.day_offset = g.day_offset
