-- Each id's rows in seq order, replays removed, with the previous price and whether anything changed.
WITH once AS (SELECT DISTINCT * FROM price_updates WHERE id IS NOT NULL),
prev AS (
  SELECT *, lag(num) OVER w AS pn, lag(price) OVER w AS prev_price, lag(seq) OVER w AS ps
  FROM once WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, seq, num, price, prev_price,
       ps IS NULL OR num IS DISTINCT FROM pn OR price IS DISTINCT FROM prev_price AS changed
FROM prev
