-- Lines lower-cased, then each distinct skip pattern deleted in line order.
WITH RECURSIVE pats AS (
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS seq, pattern
  FROM (SELECT pattern, min(line_no) AS first_line FROM skip_patterns GROUP BY pattern)
), scrub(source_file, line_no, line, seq) AS (
  SELECT source_file, line_no, lower(line), 0 FROM text_lines
  UNION ALL
  SELECT s.source_file, s.line_no, regexp_replace(s.line, p.pattern, '', 'g'), s.seq + 1
  FROM scrub s JOIN pats p ON p.seq = s.seq + 1
), scrubbed AS (
  SELECT source_file, line_no, line FROM scrub WHERE seq = (SELECT count(*) FROM pats)
)
SELECT source_file, line_no, line FROM scrubbed
