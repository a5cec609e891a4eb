-- include: quarters
-- include: classed
SELECT k.*, q.quarter, q.n,
       (SELECT coalesce(sum(s.sales), 0) FROM classed s WHERE s.market = k.market AND s.category IS NOT DISTINCT FROM k.category
          AND s.product IS NOT DISTINCT FROM k.product AND s.n = q.n) AS sales,
       CASE WHEN q.n > 3 THEN
         (SELECT coalesce(sum(s.sales), 0) FROM classed s WHERE s.market = k.market AND s.category IS NOT DISTINCT FROM k.category
            AND s.product IS NOT DISTINCT FROM k.product AND s.n BETWEEN q.n - 3 AND q.n) END AS mat_sales
FROM (SELECT DISTINCT market, category, product FROM classed) k, quarters q
