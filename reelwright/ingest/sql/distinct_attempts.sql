-- Each attempt once, however often it was delivered.
SELECT DISTINCT * EXCLUDE (body) FROM fetch_attempts
