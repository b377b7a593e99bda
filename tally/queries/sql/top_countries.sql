-- The ten countries with most records, ties by name.
WITH s AS (
  SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM sales_csv
), c AS (SELECT f[8] AS country, count(*) AS cnt FROM s WHERE len(f) >= 8 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, country) AS INTEGER) AS rank, country, cnt
FROM c ORDER BY cnt DESC, country LIMIT 10
