-- Orders priced above five times their drink's lower median price.
WITH m AS (SELECT drink, quantile_disc(price, 0.5) AS median_price FROM curated
           WHERE drink IS NOT NULL GROUP BY drink)
SELECT c.order_id, c.store_id, c.drink, c.price, m.median_price, c."timestamp"
FROM curated c JOIN m USING (drink) WHERE c.price > 5 * m.median_price
