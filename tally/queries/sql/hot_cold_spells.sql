-- Runs of consecutive hot or cold dates of each station.
WITH w AS (
  SELECT *, trim(substring(line, 40, 6)) AS mx, trim(substring(line, 48, 6)) AS mn FROM weather_lines
), parsed AS (
  SELECT *,
    CASE WHEN line = '' THEN 'empty' WHEN length(line) < 53 THEN 'short'
         WHEN TRY_CAST(mx AS FLOAT) IS NULL OR TRY_CAST(mn AS FLOAT) IS NULL THEN 'not_number' ELSE 'ok' END AS status
  FROM w
), readings AS (
  SELECT source_file, line_no, line, substring(line, 1, 5) AS station, substring(line, 7, 8) AS day,
    CASE WHEN isnan(CAST(mx AS FLOAT)) OR CAST(mx AS FLOAT) = 9999 THEN NULL ELSE CAST(mx AS FLOAT) END AS t_max,
    CASE WHEN isnan(CAST(mn AS FLOAT)) OR CAST(mn AS FLOAT) = 9999 THEN NULL ELSE CAST(mn AS FLOAT) END AS t_min
  FROM parsed WHERE status = 'ok'
), dated AS (
  SELECT station, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day, t_max, t_min FROM readings WHERE regexp_full_match(day, '[0-9]{8}')
), days AS (
  SELECT station, 'Hot Day' AS kind, day, max(t_max) AS temp FROM dated WHERE t_max > 35.0 AND day IS NOT NULL GROUP BY station, day
  UNION ALL
  SELECT station, 'Cold Day' AS kind, day, min(t_min) AS temp FROM dated WHERE t_min < 10.0 AND day IS NOT NULL GROUP BY station, day
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station, kind ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT station, kind, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CASE WHEN kind = 'Hot Day' THEN max(temp) ELSE min(temp) END AS temp
FROM runs GROUP BY station, kind, run
