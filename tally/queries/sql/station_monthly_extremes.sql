-- Per station and month: greatest maximum, least minimum, distinct reading days.
WITH w AS (
  SELECT DISTINCT source_file, line_no, line FROM weather_lines
), t AS (
  SELECT *, trim(substring(line, 40, 6)) AS mx, trim(substring(line, 48, 6)) AS mn FROM w
), ok AS (
  SELECT substring(line, 1, 5) AS station, substring(line, 7, 8) AS day,
    CASE WHEN isnan(CAST(mx AS FLOAT)) OR CAST(mx AS FLOAT) = 9999 THEN NULL ELSE CAST(mx AS FLOAT) END AS t_max,
    CASE WHEN isnan(CAST(mn AS FLOAT)) OR CAST(mn AS FLOAT) = 9999 THEN NULL ELSE CAST(mn AS FLOAT) END AS t_min
  FROM t
  WHERE line <> '' AND length(line) >= 53 AND TRY_CAST(mx AS FLOAT) IS NOT NULL AND TRY_CAST(mn AS FLOAT) IS NOT NULL
)
SELECT station, substring(day, 1, 6) AS month, max(t_max) AS t_max, min(t_min) AS t_min, count(DISTINCT day) AS days
FROM ok GROUP BY 1, 2
