-- The latest delivery of each post, a deletion flag and the number of deliveries.
WITH v AS (SELECT post_id, count(DISTINCT ingested_at) AS versions FROM posts GROUP BY post_id),
latest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1)
SELECT l.post_id, l.author_id, l.thread_id, l.posted_at, l.ingested_at, l.lang, l.source, l.text,
       l.text IS NULL AS deleted, v.versions
FROM latest l JOIN v USING (post_id)
