-- include: panel
-- include: priced
SELECT coalesce(r.quarter, p.quarter) AS quarter, coalesce(r.province, p.province) AS province,
       coalesce(r.city, p.city) AS city, coalesce(r.product, p.product) AS product,
       coalesce(r.s, 0) AS sales_raw, coalesce(p.s, 0) AS sales_proj,
       coalesce(p.s, 0) / nullif(coalesce(r.s, 0), 0) AS rate
FROM (SELECT quarter, province, city, product, coalesce(sum(sales), 0) AS s FROM panel
      WHERE pack_id IN (SELECT pack_id FROM market_packs) AND year >= '2018'
      GROUP BY quarter, province, city, product) r
FULL JOIN (SELECT quarter, province, city, product, coalesce(sum(sales), 0) AS s FROM priced
           WHERE pack_id IN (SELECT pack_id FROM market_packs) AND year >= '2018'
           GROUP BY quarter, province, city, product) p
  ON p.quarter IS NOT DISTINCT FROM r.quarter AND p.province IS NOT DISTINCT FROM r.province
 AND p.city IS NOT DISTINCT FROM r.city AND p.product IS NOT DISTINCT FROM r.product
