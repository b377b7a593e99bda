-- Lines holding both of two different hashtags.
WITH lines AS (
  SELECT post_id, author_id, thread_id, posted_at, ingested_at,
         CAST(generate_subscripts(arr, 1) AS INTEGER) AS line_no, unnest(arr) AS line
  FROM (SELECT *, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
        FROM posts WHERE text IS NOT NULL)
), toks AS (SELECT *, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM lines),
tagged AS (SELECT *, list_filter(tok, lambda x: regexp_full_match(x, '[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+')) AS tags FROM toks), d AS (SELECT list_sort(list_distinct(tags)) AS t FROM tagged WHERE len(tags) >= 2)
SELECT t[i] AS tag_a, t[j] AS tag_b, count(*) AS cnt
FROM d, range(1, len(t) + 1) a(i), range(1, len(t) + 1) b(j)
WHERE i < j GROUP BY 1, 2
