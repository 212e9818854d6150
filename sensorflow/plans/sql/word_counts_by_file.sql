-- Token occurrences per file.
WITH toks AS (
  SELECT file_name,
         unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
SELECT file_name, word, count(*) AS cnt FROM toks GROUP BY file_name, word
