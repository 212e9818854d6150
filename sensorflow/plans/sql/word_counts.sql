-- Occurrences of each token: split on single spaces, trailing empty tokens dropped,
-- an empty line is one empty token, a line of spaces has none.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT word, count(*) AS cnt FROM toks GROUP BY word
