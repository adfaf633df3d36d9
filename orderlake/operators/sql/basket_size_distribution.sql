-- Orders per drink and quantity, with the quantity's share of the drink.
SELECT drink, quantity, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY drink) AS share
FROM curated GROUP BY drink, quantity
