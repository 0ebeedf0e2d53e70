-- The stored searches and bookings that have a city and a time.
SELECT * FROM ${stored_events}
WHERE event_type IN ('search', 'booking') AND location IS NOT NULL AND "timestamp" IS NOT NULL
