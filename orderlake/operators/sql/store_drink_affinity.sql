-- Each drink's share of a store's orders against its share of all orders.
WITH r AS (SELECT store_id, drink FROM curated WHERE drink IS NOT NULL),
     p AS (SELECT store_id, drink, count(*) AS orders FROM r GROUP BY store_id, drink),
     d AS (SELECT drink, count(*) AS drink_orders FROM r GROUP BY drink),
     t AS (SELECT count(*) AS n FROM r)
SELECT p.store_id, p.drink, p.orders,
       p.orders / sum(p.orders) OVER (PARTITION BY p.store_id) AS store_share,
       d.drink_orders / t.n AS overall_share,
       (p.orders / sum(p.orders) OVER (PARTITION BY p.store_id)) / (d.drink_orders / t.n) AS lift
FROM p JOIN d USING (drink) CROSS JOIN t
