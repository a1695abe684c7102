WITH c AS (
  SELECT 'id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(id)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT id) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'sender_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(sender_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT sender_id) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(sender_id)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT sender_id) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'recipient' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(recipient) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT recipient) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(recipient)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT recipient) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'status' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT status) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(status)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT status) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'provider' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(provider) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT provider) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(provider)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT provider) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'error_msg' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(error_msg) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT error_msg) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(error_msg)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT error_msg) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'sent_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(sent_at) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT sent_at) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(sent_at)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT sent_at) / COUNT(*), 4) END AS distinct_rate FROM send_log
  UNION ALL
  SELECT 'inserted_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(inserted_at) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT inserted_at) AS BIGINT) AS distinct_count, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round((COUNT(*) - COUNT(inserted_at)) / COUNT(*), 4) END AS null_rate, CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE round(COUNT(DISTINCT inserted_at) / COUNT(*), 4) END AS distinct_rate FROM send_log
),
num AS (
  SELECT 'id' AS column_name, round(CAST(min(id) AS DOUBLE), 4) AS min_value, round(CAST(max(id) AS DOUBLE), 4) AS max_value, round(avg(id), 4) AS mean_value, round(stddev_pop(id), 4) AS std_value FROM send_log
  UNION ALL
  SELECT 'sender_id' AS column_name, round(CAST(min(sender_id) AS DOUBLE), 4) AS min_value, round(CAST(max(sender_id) AS DOUBLE), 4) AS max_value, round(avg(sender_id), 4) AS mean_value, round(stddev_pop(sender_id), 4) AS std_value FROM send_log
),
q AS (
  SELECT 'id' AS column_name, round(max(v) FILTER (WHERE pr <= 0.25), 4) AS p25, round(max(v) FILTER (WHERE pr <= 0.5), 4) AS p50, round(max(v) FILTER (WHERE pr <= 0.75), 4) AS p75 FROM (SELECT CAST(id AS DOUBLE) AS v, CASE WHEN COUNT(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY id) END AS pr FROM send_log WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'sender_id' AS column_name, round(max(v) FILTER (WHERE pr <= 0.25), 4) AS p25, round(max(v) FILTER (WHERE pr <= 0.5), 4) AS p50, round(max(v) FILTER (WHERE pr <= 0.75), 4) AS p75 FROM (SELECT CAST(sender_id AS DOUBLE) AS v, CASE WHEN COUNT(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY sender_id) END AS pr FROM send_log WHERE sender_id IS NOT NULL)
),
tx AS (
  SELECT 'recipient' AS column_name, CAST(min(strlen(recipient)) AS BIGINT) AS min_length, CAST(max(strlen(recipient)) AS BIGINT) AS max_length, round(avg(strlen(recipient)), 4) AS avg_length FROM send_log
  UNION ALL
  SELECT 'status' AS column_name, CAST(min(strlen(status)) AS BIGINT) AS min_length, CAST(max(strlen(status)) AS BIGINT) AS max_length, round(avg(strlen(status)), 4) AS avg_length FROM send_log
  UNION ALL
  SELECT 'provider' AS column_name, CAST(min(strlen(provider)) AS BIGINT) AS min_length, CAST(max(strlen(provider)) AS BIGINT) AS max_length, round(avg(strlen(provider)), 4) AS avg_length FROM send_log
  UNION ALL
  SELECT 'error_msg' AS column_name, CAST(min(strlen(error_msg)) AS BIGINT) AS min_length, CAST(max(strlen(error_msg)) AS BIGINT) AS max_length, round(avg(strlen(error_msg)), 4) AS avg_length FROM send_log
),
d AS (
  SELECT 'sent_at' AS column_name, min(sent_at) AS min_date, max(sent_at) AS max_date, CAST(date_diff('day', CAST(min(sent_at) AS DATE), CAST(max(sent_at) AS DATE)) AS INTEGER) AS date_range_days FROM send_log
  UNION ALL
  SELECT 'inserted_at' AS column_name, min(inserted_at) AS min_date, max(inserted_at) AS max_date, CAST(date_diff('day', CAST(min(inserted_at) AS DATE), CAST(max(inserted_at) AS DATE)) AS INTEGER) AS date_range_days FROM send_log
),
tv AS (
  SELECT 'recipient' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(recipient AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE recipient IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
  UNION ALL
  SELECT 'status' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(status AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE status IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
  UNION ALL
  SELECT 'provider' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(provider AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE provider IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
  UNION ALL
  SELECT 'error_msg' AS column_name, coalesce((SELECT list({'value': v, 'count': n} ORDER BY n DESC, v) FROM (SELECT CAST(error_msg AS VARCHAR) AS v, CAST(COUNT(*) AS BIGINT) AS n FROM send_log WHERE error_msg IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)), []) AS top_values
),
kinds(column_name, kind) AS (
  VALUES ('id', 'numeric'), ('sender_id', 'numeric'), ('recipient', 'text'), ('status', 'text'),
         ('provider', 'text'), ('error_msg', 'text'), ('sent_at', 'datetime'), ('inserted_at', 'datetime')
)
SELECT c.column_name, k.kind, c.row_count, c.null_count, c.distinct_count, c.null_rate, c.distinct_rate,
       num.min_value, num.max_value, num.mean_value, num.std_value, q.p25, q.p50, q.p75,
       tx.min_length, tx.max_length, tx.avg_length, d.min_date, d.max_date, d.date_range_days, tv.top_values
FROM c
JOIN kinds k ON k.column_name = c.column_name
LEFT JOIN num ON num.column_name = c.column_name
LEFT JOIN q ON q.column_name = c.column_name
LEFT JOIN tx ON tx.column_name = c.column_name
LEFT JOIN d ON d.column_name = c.column_name
LEFT JOIN tv ON tv.column_name = c.column_name
