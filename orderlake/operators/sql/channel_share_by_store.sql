-- Each channel's share of its store's orders.
SELECT store_id, system, count(*) AS orders,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS order_share
FROM curated GROUP BY store_id, system
