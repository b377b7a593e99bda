-- Hot and cold day events of every reading.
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
), events AS (
  SELECT 'Hot Day' AS kind, day, t_max AS temp FROM readings WHERE t_max > 35.0
  UNION ALL
  SELECT 'Cold Day' AS kind, day, t_min AS temp FROM readings WHERE t_min < 10.0
)
SELECT kind, day, temp FROM events
