-- include: priced
SELECT coalesce(o.quarter, n.quarter) AS quarter, coalesce(o.province, n.province) AS province,
       coalesce(o.city, n.city) AS city, coalesce(o.pack_id, n.pack_id) AS pack_id,
       o.units AS units_prior, o.sales AS sales_prior, n.units AS units_now, n.sales AS sales_now,
       n.sales / nullif(o.sales, 0) AS sales_ratio
FROM (SELECT quarter, province, city, pack_id, sum(units) AS units, sum(sales) AS sales
      FROM (SELECT DISTINCT quarter, province, city, product, pack_id, units, sales FROM prior_delivery) d
      GROUP BY quarter, province, city, pack_id) o
FULL JOIN (SELECT quarter, province, city, pack_id, sum(units) AS units, sum(sales) AS sales FROM priced
           GROUP BY quarter, province, city, pack_id) n
  ON n.quarter = o.quarter AND n.province IS NOT DISTINCT FROM o.province AND n.city = o.city AND n.pack_id = o.pack_id
WHERE coalesce(o.quarter, n.quarter) IN (SELECT quarter FROM prior_delivery)
  AND coalesce(o.quarter, n.quarter) IN (SELECT quarter FROM priced)
