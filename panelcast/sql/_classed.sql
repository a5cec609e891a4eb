-- include: market_sales
-- include: quarters
SELECT m.market, m.product, m.sales, q.n,
       CASE WHEN m.atc4 = 'K07A1' THEN 'core' WHEN m.atc4 IN ('K07A2', 'K07B1', 'K07C3') THEN 'related' END AS category
FROM market_sales m JOIN quarters q ON q.quarter = m.quarter
