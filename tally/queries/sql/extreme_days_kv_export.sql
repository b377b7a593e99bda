-- Hot and cold day events as "kind day<TAB>temp" lines.
WITH w AS (
  SELECT *, trim(substring(line, 40, 6)) AS mx, trim(substring(line, 48, 6)) AS mn FROM weather_lines
), readings AS (
  SELECT substring(line, 7, 8) AS day,
    CASE WHEN isnan(CAST(mx AS FLOAT)) OR CAST(mx AS FLOAT) = 9999 THEN NULL ELSE CAST(mx AS FLOAT) END AS t_max,
    CASE WHEN isnan(CAST(mn AS FLOAT)) OR CAST(mn AS FLOAT) = 9999 THEN NULL ELSE CAST(mn AS FLOAT) END AS t_min
  FROM w
  WHERE line <> '' AND length(line) >= 53 AND TRY_CAST(mx AS FLOAT) IS NOT NULL AND TRY_CAST(mn AS FLOAT) IS NOT NULL
), events AS (
  SELECT 'Hot Day' AS kind, day, t_max AS temp FROM readings WHERE t_max > 35.0
  UNION ALL
  SELECT 'Cold Day' AS kind, day, t_min AS temp FROM readings WHERE t_min < 10.0
)
SELECT concat(kind, ' ', day, chr(9), CAST(temp AS VARCHAR)) AS line FROM events
