-- Log-likelihood ratio of every ordered pair of adjacent tokens.
WITH t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM text_lines),
p AS (SELECT tok[i] AS w1, tok[i + 1] AS w2 FROM t, range(1, len(tok)) r(i)), k AS (
  SELECT w1, w2, count(*) AS cnt FROM p GROUP BY w1, w2
), m AS (
  SELECT w1, w2, cnt, CAST(cnt AS DOUBLE) AS o, CAST(sum(cnt) OVER (PARTITION BY w1) AS DOUBLE) AS r,
         CAST(sum(cnt) OVER (PARTITION BY w2) AS DOUBLE) AS c, CAST(sum(cnt) OVER () AS DOUBLE) AS n FROM k
)
SELECT w1, w2, cnt, r * c / n AS expected,
       2 * (o * ln(o / (r * c / n))
            + CASE WHEN r > o THEN (r - o) * ln((r - o) / (r * (n - c) / n)) ELSE 0 END
            + CASE WHEN c > o THEN (c - o) * ln((c - o) / ((n - r) * c / n)) ELSE 0 END
            + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) / ((n - r) * (n - c) / n)) ELSE 0 END) AS score
FROM m
