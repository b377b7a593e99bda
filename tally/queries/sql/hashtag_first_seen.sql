-- First posting time, author and post of every hashtag, with its occurrences.
WITH lines AS (
  SELECT posted_at, author_id, post_id,
         unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM posts WHERE text IS NOT NULL
), toks AS (
  SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok
  FROM lines
), occ AS (
  SELECT posted_at, author_id, post_id, unnest(list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+'))) AS hashtag
  FROM toks
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posted_at, post_id) AS rn, count(*) OVER (PARTITION BY hashtag) AS cnt
  FROM occ
)
SELECT hashtag, posted_at AS first_posted_at, author_id, post_id, cnt FROM ranked WHERE rn = 1
