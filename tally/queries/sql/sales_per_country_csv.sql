-- Sales records per trimmed country with lines read as CSV records.
WITH recs AS (
  SELECT list_transform(
           regexp_extract_all(concat(',', line), ',("(?:[^"]|"")*"|[^,]*)', 0),
           lambda x: CASE WHEN regexp_full_match(x, ',".*"') THEN replace(x[3:-2], '""', '"') ELSE x[2:] END
         ) AS f
  FROM sales_csv WHERE line <> ''
), good AS (
  SELECT NULLIF(regexp_replace(f[8], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '') AS country,
         CASE WHEN regexp_full_match(replace(f[3], ',', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(f[3], ',', '') AS BIGINT) END AS price
  FROM recs WHERE len(f) >= 8 AND f[1] <> 'Transaction_date'
)
SELECT country, count(*) AS cnt FROM good GROUP BY country
