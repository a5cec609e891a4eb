-- include: priced
SELECT quarter, province, city, product, pack_id, coalesce(sum(units), 0) AS units,
       coalesce(sum(sales), 0) AS sales
FROM (SELECT DISTINCT quarter, province, city, product, pack_id, units, sales FROM prior_delivery
      UNION ALL
      SELECT quarter, province, city, product, pack_id, sum(units), sum(sales) FROM priced
      GROUP BY quarter, province, city, product, pack_id) u
GROUP BY quarter, province, city, product, pack_id
