-- Distinct files holding each word, and its occurrences.
SELECT word, count(DISTINCT source_file) AS files, count(*) AS cnt
FROM (SELECT source_file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
