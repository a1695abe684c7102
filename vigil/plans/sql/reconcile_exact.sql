WITH src AS (SELECT lower(trim(email)) AS v FROM suppression_list),
tgt AS (SELECT DISTINCT v FROM src),
s AS (SELECT v, COUNT(*) AS n FROM src GROUP BY v),
t AS (SELECT v, COUNT(*) AS n FROM tgt GROUP BY v),
d AS (SELECT coalesce(s.v, t.v) AS v, coalesce(s.n, 0) - coalesce(t.n, 0) AS diff
      FROM s FULL JOIN t ON s.v IS NOT DISTINCT FROM t.v)
SELECT CAST((SELECT COUNT(*) FROM src) AS BIGINT) AS source_rows,
       CAST((SELECT COUNT(*) FROM tgt) AS BIGINT) AS target_rows,
       CAST(coalesce(SUM(diff) FILTER (WHERE diff > 0), 0) AS BIGINT) AS source_surplus,
       CAST(coalesce(-SUM(diff) FILTER (WHERE diff < 0), 0) AS BIGINT) AS target_surplus,
       min(coalesce(v, 'NULL')) FILTER (WHERE diff <> 0) AS smallest_diff,
       CASE WHEN (SELECT COUNT(*) FROM src) = 0 AND (SELECT COUNT(*) FROM tgt) = 0 THEN 'Passed'
            WHEN (SELECT COUNT(*) FROM src) = 0 OR (SELECT COUNT(*) FROM tgt) = 0 THEN 'Failed'
            WHEN COUNT(*) FILTER (WHERE diff <> 0) > 0 THEN 'Failed' ELSE 'Passed' END AS result_status
FROM d
