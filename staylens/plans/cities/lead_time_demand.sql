SELECT location, date_trunc('month', check_in_time)::DATE AS travel_month, count(*) AS searches,
    count(DISTINCT user_id) AS users, avg(lead_days) AS avg_lead_days, median(lead_days::DOUBLE) AS median_lead_days
FROM (SELECT *, check_in_time::DATE - "timestamp"::DATE AS lead_days FROM ${counted_events})
WHERE event_type = 'search' AND lead_days >= 0
GROUP BY ALL
