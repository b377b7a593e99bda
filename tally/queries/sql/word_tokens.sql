-- Every word occurrence with its 1-based position in the line.
SELECT source_file, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT source_file, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM text_lines)
