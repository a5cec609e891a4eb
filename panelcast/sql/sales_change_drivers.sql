-- include: market_sales
-- include: positions
SELECT coalesce(n.market, b.market) AS market, coalesce(n.product, b.product) AS product, coalesce(n.quarter, b.later) AS quarter,
       coalesce(sum(b.sales), 0) AS sales_before, coalesce(sum(n.sales), 0) AS sales_now,
       coalesce(sum((n.units - b.units) * (b.sales / b.units)), 0) AS volume_effect,
       coalesce(sum((n.sales / n.units - b.sales / b.units) * n.units), 0) AS price_effect,
       coalesce(sum(CASE WHEN b.market IS NULL THEN n.sales END), 0) AS gained,
       coalesce(sum(CASE WHEN n.market IS NULL THEN -b.sales END), 0) AS lost
FROM (SELECT * FROM positions WHERE quarter >= '2019Q1') n
FULL JOIN (SELECT * FROM positions WHERE later <= '2020Q3') b
  ON b.later = n.quarter AND b.market = n.market AND b.product IS NOT DISTINCT FROM n.product
 AND b.province IS NOT DISTINCT FROM n.province AND b.city = n.city AND b.pack_id = n.pack_id
GROUP BY 1, 2, 3
