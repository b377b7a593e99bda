-- Every adjacent space-token pair with its position.
WITH t AS (SELECT source_file, line_no, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM text_lines)
SELECT source_file, line_no, CAST(i AS INTEGER) AS pos, tok[i] AS w1, tok[i + 1] AS w2
FROM t, range(1, len(tok)) r(i)
