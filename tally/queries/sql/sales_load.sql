-- Typed sales records of every CSV line that is no header and has eight closed fields.
WITH recs AS (
  SELECT source_file, line_no,
         list_transform(
           regexp_extract_all(concat(',', line), ',("(?:[^"]|"")*"|[^,]*)', 0),
           lambda x: CASE WHEN regexp_full_match(x, ',".*"') THEN replace(x[3:-2], '""', '"') ELSE x[2:] END
         ) AS raw
  FROM (SELECT DISTINCT source_file, line_no, line FROM sales_csv WHERE line <> '')
), good AS (
  SELECT source_file, line_no, list_transform(raw, lambda x: NULLIF(regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '')) AS f
  FROM recs WHERE len(raw) >= 8 AND raw[1] <> 'Transaction_date' AND NOT list_bool_or(list_transform(raw, lambda x: starts_with(x, '"')))
), timed AS (
  SELECT *, list_transform([f[1], f[9], f[10]], lambda x:
    CASE WHEN regexp_full_match(x, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} +[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(regexp_replace(x, '/([0-9]{2}) ', '/20\1 '), '%m/%d/%Y %H:%M')
         WHEN regexp_full_match(x, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(x, '%m/%d/%Y %H:%M') END) AS t
  FROM good
)
SELECT source_file, line_no, timezone('UTC', t[1]) AS sold_at, f[2] AS product,
       CASE WHEN regexp_full_match(replace(f[3], ',', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(f[3], ',', '') AS BIGINT) END AS price,
       f[4] AS payment_type, f[5] AS name, f[6] AS city, f[7] AS state, f[8] AS country,
       timezone('UTC', t[2]) AS account_created, timezone('UTC', t[3]) AS last_login,
       CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END AS longitude
FROM timed
