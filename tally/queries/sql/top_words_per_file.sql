-- The ten most frequent words of each source file, ties by word.
WITH c AS (
  SELECT source_file, word, count(*) AS cnt
  FROM (SELECT source_file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY source_file, word
), r AS (
  SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
  FROM c
)
SELECT * FROM r WHERE rank <= 10
