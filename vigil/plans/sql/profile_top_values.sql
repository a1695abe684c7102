SELECT 'recipient' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(recipient AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE recipient IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
UNION ALL
SELECT 'status' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(status AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE status IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
UNION ALL
SELECT 'provider' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(provider AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE provider IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
UNION ALL
SELECT 'error_msg' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(error_msg AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE error_msg IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
