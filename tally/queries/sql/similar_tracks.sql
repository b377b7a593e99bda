-- The ten other tracks sharing the greatest part of a track's listeners.
WITH parsed AS (
  SELECT *, len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
            AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AS valid
  FROM (SELECT *, CASE WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS f FROM listen_log)
), plays AS (
  SELECT *, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS track_id FROM parsed WHERE valid
), p AS (
  SELECT DISTINCT user_id, track_id FROM plays
), n AS (SELECT track_id, count(*) AS n FROM p GROUP BY track_id
), s AS (
  SELECT a.track_id AS a, b.track_id AS b, count(*) AS shared
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY 1, 2
), r AS (
  SELECT a AS track_id, b AS similar_id, shared, shared / (x.n + y.n - shared) AS similarity
  FROM s JOIN n x ON x.track_id = a JOIN n y ON y.track_id = b
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank FROM r
)
SELECT track_id, rank, similar_id, shared, similarity FROM ranked WHERE rank <= 10
