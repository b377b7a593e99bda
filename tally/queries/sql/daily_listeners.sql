-- Distinct listeners per track per UTC day of arrival.
WITH parsed AS (
  SELECT *, len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
            AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AS valid
  FROM (SELECT *, CASE WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS f FROM listen_log)
), plays AS (
  SELECT *, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS track_id FROM parsed WHERE valid
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, track_id, count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1, 2
