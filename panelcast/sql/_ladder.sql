-- include: imputed_panel
SELECT 1 AS level, pack_id, NULL AS year, quarter, province, city, sum(sales) / nullif(sum(units), 0) AS price
FROM imputed_panel GROUP BY pack_id, quarter, province, city
UNION ALL SELECT 2, pack_id, year, NULL, province, city, sum(sales) / nullif(sum(units), 0)
FROM imputed_panel GROUP BY pack_id, year, province, city
UNION ALL SELECT 3, pack_id, NULL, quarter, province, NULL, sum(sales) / nullif(sum(units), 0)
FROM imputed_panel GROUP BY pack_id, quarter, province
UNION ALL SELECT 4, pack_id, year, NULL, province, NULL, sum(sales) / nullif(sum(units), 0)
FROM imputed_panel GROUP BY pack_id, year, province
UNION ALL SELECT 5, pack_id, NULL, quarter, NULL, NULL, sum(sales) / nullif(sum(units), 0)
FROM imputed_panel GROUP BY pack_id, quarter
UNION ALL SELECT 6, pack_id, year, NULL, NULL, NULL, sum(sales) / nullif(sum(units), 0)
FROM imputed_panel GROUP BY pack_id, year
