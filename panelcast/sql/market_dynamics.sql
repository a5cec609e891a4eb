-- Every product found in a market against every quarter of the window, earlier quarters by self-joins.
-- include: market_quarters
SELECT a.market, a.category, a.product, a.quarter, a.sales,
       a.sales / nullif(sum(a.sales) OVER (PARTITION BY a.market, a.quarter), 0) AS share,
       a.sales / nullif(b.sales, 0) AS growth, a.mat_sales, a.mat_sales / nullif(b.mat_sales, 0) AS mat_growth
FROM market_quarters a
LEFT JOIN market_quarters b ON b.market = a.market AND b.category IS NOT DISTINCT FROM a.category
  AND b.product IS NOT DISTINCT FROM a.product AND b.n = a.n - 4
