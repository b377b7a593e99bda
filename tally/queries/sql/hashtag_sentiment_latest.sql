-- Hashtag sentiment over the latest delivery of each post.
WITH lex AS (
  SELECT line AS word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS polarity
  FROM lexicon_lines WHERE line <> '' AND NOT starts_with(line, ';') GROUP BY line
), latest AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
), lines AS (
  SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM latest WHERE text IS NOT NULL
), toks AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
scored AS (
  SELECT list_distinct(list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+'))) AS tags,
         coalesce((SELECT sum(lex.polarity) FROM unnest(r.tok) u(w) JOIN lex ON lex.word = u.w), 0) AS diff,
         len(r.tok) AS n_tokens
  FROM toks r
)
SELECT tag AS hashtag, sum(diff) / sum(n_tokens) AS sentiment
FROM (SELECT unnest(tags) AS tag, diff, n_tokens FROM scored) GROUP BY tag
