-- Hashtag sentiment where a tag is credited with every line of its thread from
-- its first mention on (identical rows once; lines ordered by posted_at,
-- post_id, ingested_at, line number).
WITH lex AS (
  SELECT line AS word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS polarity
  FROM lexicon_lines WHERE line <> '' AND NOT starts_with(line, ';') GROUP BY line
), d AS (
  SELECT DISTINCT thread_id, post_id, posted_at, ingested_at, text FROM posts WHERE text IS NOT NULL
), lines AS (
  SELECT thread_id, post_id, posted_at, ingested_at, generate_subscripts(arr, 1) AS line_no, unnest(arr) AS line
  FROM (SELECT *, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr FROM d)
), toks AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
recs AS (
  SELECT thread_id, posted_at, post_id, ingested_at, line_no,
         list_distinct(list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+'))) AS tags,
         coalesce((SELECT sum(lex.polarity) FROM unnest(r.tok) u(w) JOIN lex ON lex.word = u.w), 0) AS diff,
         len(r.tok) AS n_tokens
  FROM toks r
), suffix AS (
  SELECT *,
    sum(diff) OVER w AS s_diff, sum(n_tokens) OVER w AS s_n,
    row_number() OVER (PARTITION BY thread_id ORDER BY posted_at, post_id, ingested_at, line_no) AS ord
  FROM recs
  WINDOW w AS (PARTITION BY thread_id ORDER BY posted_at DESC, post_id DESC, ingested_at DESC, line_no DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), firsts AS (
  SELECT thread_id, tag, arg_min(s_diff, ord) AS s_diff, arg_min(s_n, ord) AS s_n
  FROM (SELECT thread_id, ord, s_diff, s_n, unnest(tags) AS tag FROM suffix)
  GROUP BY thread_id, tag
)
SELECT tag AS hashtag, sum(s_diff) / sum(s_n) AS sentiment FROM firsts GROUP BY tag
