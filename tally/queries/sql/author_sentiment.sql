-- Lexicon sentiment of each author over all their lines.
WITH lex AS (
  SELECT line AS word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS polarity
  FROM lexicon_lines WHERE line <> '' AND NOT starts_with(line, ';') GROUP BY line
), lines AS (
  SELECT post_id, author_id, thread_id, posted_at, ingested_at,
         CAST(generate_subscripts(arr, 1) AS INTEGER) AS line_no, unnest(arr) AS line
  FROM (SELECT *, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
        FROM posts WHERE text IS NOT NULL)
), toks AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
tagged AS (SELECT *, list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+')) AS tags FROM toks), scored AS (
  SELECT r.*, coalesce((SELECT sum(lex.polarity) FROM unnest(r.tok) u(w) JOIN lex ON lex.word = u.w), 0) AS diff,
         CAST(len(r.tok) AS BIGINT) AS n_tokens
  FROM tagged r
)
SELECT author_id, CASE WHEN sum(n_tokens) = 0 THEN NULL ELSE sum(diff) / sum(n_tokens) END AS sentiment,
       count(*) AS records
FROM scored GROUP BY author_id
