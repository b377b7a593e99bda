-- Bigram counts as w1<TAB><TAB>+w2<TAB>count lines.
WITH t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tok FROM text_lines),
p AS (SELECT tok[i] AS w1, tok[i + 1] AS w2 FROM t, range(1, len(tok)) r(i))
SELECT concat(w1, chr(9), chr(9), '+', w2, chr(9), count(*)) AS line FROM p GROUP BY w1, w2
