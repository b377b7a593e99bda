-- Records per raw country field (field 8 of a plain comma split).
WITH s AS (
  SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM sales_csv
)
SELECT f[8] AS country, count(*) AS cnt FROM s WHERE len(f) >= 8 GROUP BY 1
