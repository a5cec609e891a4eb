-- include: market_sales
-- include: audit_values
SELECT coalesce(s.market, a.market) AS market, coalesce(s.pack_id, a.pack_id) AS pack_id, coalesce(s.quarter, a.quarter) AS quarter,
       s.sales, a.value AS value_audit, s.sales / nullif(a.value, 0) AS coverage,
       s.sales / nullif(s.total, 0) AS share, a.value / nullif(a.total, 0) AS share_audit, s.growth, a.growth AS growth_audit
FROM (SELECT n.*, sum(n.sales) OVER (PARTITION BY n.market, n.quarter) AS total, n.sales / nullif(b.sales, 0) AS growth
      FROM (SELECT market, pack_id, quarter, sum(sales) AS sales FROM market_sales WHERE quarter LIKE '____Q_' AND quarter BETWEEN '2018Q1' AND '2020Q3' GROUP BY ALL) n
      LEFT JOIN (SELECT market, pack_id, quarter, sum(sales) AS sales FROM market_sales WHERE quarter LIKE '____Q_' AND quarter BETWEEN '2018Q1' AND '2020Q3' GROUP BY ALL) b
        ON b.market = n.market AND b.pack_id = n.pack_id
       AND b.quarter = CAST(CAST(substr(n.quarter, 1, 4) AS INTEGER) - 1 AS VARCHAR) || substr(n.quarter, 5)) s
FULL JOIN (SELECT n.*, sum(n.value) OVER (PARTITION BY n.market, n.quarter) AS total, n.value / nullif(b.value, 0) AS growth
           FROM audit_values n
           LEFT JOIN audit_values b
             ON b.market = n.market AND b.pack_id = n.pack_id
            AND b.quarter = CAST(CAST(substr(n.quarter, 1, 4) AS INTEGER) - 1 AS VARCHAR) || substr(n.quarter, 5)) a
  ON a.market = s.market AND a.pack_id = s.pack_id AND a.quarter = s.quarter
