-- Word occurrences per source file.
SELECT source_file, word, count(*) AS cnt
FROM (SELECT source_file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY source_file, word
