-- Stored row count of each input table.
SELECT 'liquor_invoices' AS table_name, COUNT(*)::BIGINT AS row_count FROM liquor_invoices
UNION ALL SELECT 'crash_reports', COUNT(*) FROM crash_reports
UNION ALL SELECT 'daily_crash_counts', COUNT(*) FROM daily_crash_counts
UNION ALL SELECT 'config_entries', COUNT(*) FROM config_entries
UNION ALL SELECT 'config_commands', COUNT(*) FROM config_commands
UNION ALL SELECT 'app_users', COUNT(*) FROM app_users
UNION ALL SELECT 'user_cache', COUNT(*) FROM user_cache
UNION ALL SELECT 'user_updates', COUNT(*) FROM user_updates
UNION ALL SELECT 'user_lookups', COUNT(*) FROM user_lookups
