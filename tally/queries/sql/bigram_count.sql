-- Adjacent space-token pairs within each line, counted.
WITH t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM text_lines),
p AS (SELECT tok[i] AS w1, tok[i + 1] AS w2 FROM t, range(1, len(tok)) r(i))
SELECT w1, w2, count(*) AS cnt FROM p GROUP BY w1, w2
