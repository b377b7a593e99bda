-- Sales lines with fewer than eight fields.
WITH s AS (
  SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM sales_csv
)
SELECT source_file, line_no, line, CAST(len(f) AS INTEGER) AS fields FROM s WHERE len(f) < 8
