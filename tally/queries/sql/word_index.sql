-- The lines of each file that hold a word.
SELECT word, source_file, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT source_file, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, source_file
