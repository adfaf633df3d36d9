-- Store hours above three times the usual count for that hour, plus five.
WITH h AS (SELECT store_id, order_date, order_hour, count(*) AS orders FROM curated
           GROUP BY store_id, order_date, order_hour),
     b AS (SELECT store_id, order_hour, CAST(quantile_disc(orders, 0.5) AS BIGINT) AS baseline
           FROM h GROUP BY store_id, order_hour)
SELECT h.store_id, h.order_date, h.order_hour, h.orders, b.baseline
FROM h JOIN b USING (store_id, order_hour) WHERE h.orders > 3 * b.baseline + 5
