-- The highest-seq row of every non-null id.
WITH latest AS (
  SELECT id, arg_max({'num': num, 'price': price, 'seq': seq}, seq) AS r
  FROM price_updates WHERE id IS NOT NULL GROUP BY id
)
SELECT id, r.num AS num, r.price AS price, r.seq AS seq FROM latest
