-- Word counts as word<TAB>count lines.
SELECT concat(word, chr(9), count(*)) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
