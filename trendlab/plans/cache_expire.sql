-- Cache entries with their 60-second expiry, kept while live at 2024-03-01 12:00:00.
SELECT cache_key, payload, cached_at, cached_at + INTERVAL 60 SECOND AS expires_at
FROM user_cache WHERE cached_at + INTERVAL 60 SECOND > TIMESTAMP '2024-03-01 12:00:00'
