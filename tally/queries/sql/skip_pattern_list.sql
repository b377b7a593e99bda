-- Distinct skip patterns in line order.
SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS seq, pattern
FROM (SELECT pattern, min(line_no) AS first_line FROM skip_patterns GROUP BY pattern)
