-- Occurrences of every word (maximal run of characters other than space, tab,
-- LF, CR and form feed) over all plain-text lines.
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
