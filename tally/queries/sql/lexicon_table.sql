-- One row per distinct word; 1 when on the positive list, else -1.
WITH lex AS (
  SELECT line AS word, max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS polarity
  FROM lexicon_lines WHERE line <> '' AND NOT starts_with(line, ';') GROUP BY line
)
SELECT word, CAST(polarity AS INTEGER) AS polarity FROM lex
