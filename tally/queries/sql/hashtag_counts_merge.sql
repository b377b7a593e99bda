-- Hashtag totals with the latest UTC ingestion day holding each tag.
WITH lines AS (
  SELECT ingested_at, unnest(string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM posts WHERE text IS NOT NULL
), toks AS (SELECT ingested_at, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
tagged AS (SELECT ingested_at, list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+')) AS tags FROM toks)
SELECT tag AS hashtag, count(*) AS cnt, max(CAST(timezone('UTC', ingested_at) AS DATE)) AS last_day
FROM (SELECT ingested_at, unnest(tags) AS tag FROM tagged) GROUP BY tag
