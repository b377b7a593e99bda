-- Hashtag counts over the latest delivery of each post; deleted posts give nothing.
WITH latest AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
), lines AS (
  SELECT unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM latest WHERE text IS NOT NULL
), toks AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
tagged AS (SELECT list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+')) AS tags FROM toks)
SELECT tag AS hashtag, count(*) AS cnt FROM (SELECT unnest(tags) AS tag FROM tagged) GROUP BY tag
