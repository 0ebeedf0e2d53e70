WITH used AS (
    SELECT user_id, event_type, "timestamp"::DATE AS day, min(day) OVER (PARTITION BY user_id) AS cohort_day
    FROM ${stored_events}
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM used GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_after, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'booking') AS booking_users,
    cohort_users, active_users / cohort_users AS retention
FROM used JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
