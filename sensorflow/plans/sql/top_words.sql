-- The 100 most frequent tokens, ties by code points.
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
), counts AS (SELECT word, count(*) AS cnt FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, encode(word) ASC) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, encode(word) ASC LIMIT 100
