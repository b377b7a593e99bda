-- Words on both lists with their line counts on each.
SELECT line AS word, count(*) FILTER (WHERE list_name = 'positive') AS positive_lines,
       count(*) FILTER (WHERE list_name = 'negative') AS negative_lines
FROM lexicon_lines WHERE line <> '' AND NOT starts_with(line, ';')
GROUP BY line HAVING positive_lines > 0 AND negative_lines > 0
