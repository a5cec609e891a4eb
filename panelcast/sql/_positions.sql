-- include: market_sales
SELECT market, product, province, city, pack_id, quarter,
       CAST(CAST(substr(quarter, 1, 4) AS INTEGER) + 1 AS VARCHAR) || substr(quarter, 5) AS later,
       sum(units) AS units, sum(sales) AS sales
FROM market_sales WHERE quarter LIKE '____Q_' AND quarter BETWEEN '2018Q1' AND '2020Q3'
GROUP BY market, product, province, city, pack_id, quarter
