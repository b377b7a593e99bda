-- Distinct users per track over valid listen lines.
WITH parsed AS (
  SELECT *, len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
            AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AS valid
  FROM (SELECT *, CASE WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS f FROM listen_log)
)
SELECT CAST(f[2] AS INTEGER) AS track_id, count(DISTINCT CAST(f[1] AS INTEGER)) AS listeners
FROM parsed WHERE valid GROUP BY 1
