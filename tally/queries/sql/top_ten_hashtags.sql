-- One stored line for each of the ten largest distinct counts, greatest key winning.
WITH c AS (
  SELECT *, CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM count_lines
), p AS (
  SELECT *, f[1] AS key,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS cnt
  FROM c
), v AS (SELECT key, cnt, line FROM p WHERE len(f) >= 2 AND cnt IS NOT NULL),
b AS (SELECT cnt, max({'k': key, 'l': line}) AS w FROM v GROUP BY cnt)
SELECT w.k AS hashtag, cnt, w.l AS line FROM b ORDER BY cnt DESC LIMIT 10
