-- Columns of the nine input tables with positions and Spark type names, as read from Parquet.
SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name IN ('liquor_invoices', 'crash_reports', 'daily_crash_counts', 'config_entries', 'config_commands',
                     'app_users', 'user_cache', 'user_updates', 'user_lookups')
