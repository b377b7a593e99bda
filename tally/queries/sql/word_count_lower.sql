-- Occurrences of every word of the lower-cased lines.
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
