-- Each store's share of all revenue and orders.
SELECT store_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) AS revenue_share,
       n / sum(n) OVER () AS order_share
FROM (SELECT store_id, sum(CAST(revenue AS DECIMAL(38, 8))) AS rev, count(*) AS n
      FROM curated GROUP BY store_id)
