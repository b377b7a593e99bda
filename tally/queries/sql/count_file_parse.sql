-- Stored count lines with two or more fields, typed.
WITH c AS (
  SELECT *, CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM count_lines
), p AS (
  SELECT *, f[1] AS key,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS cnt
  FROM c
)
SELECT source_file, line_no, key, cnt, cnt IS NOT NULL AS valid, line FROM p WHERE len(f) >= 2
