-- Word totals with the number of files holding each word.
SELECT word, count(*) AS cnt, count(DISTINCT source_file) AS files
FROM (SELECT source_file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
