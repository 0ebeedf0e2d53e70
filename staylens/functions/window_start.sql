-- The start of the 50-minute window, aligned to the Unix epoch, that holds a time.
time_bucket(INTERVAL 50 MINUTE, $argument, TIMESTAMP '1970-01-01')
