-- The ten most frequent words, ties broken by word.
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word)
ORDER BY cnt DESC, word
LIMIT 10
