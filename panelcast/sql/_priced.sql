-- include: projected_universe
-- include: ladder
SELECT year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id, price, sales / price AS units, sales, price_level FROM (
  SELECT u.*, coalesce(l1.price, l2.price, l3.price, l4.price, l5.price, l6.price) AS price,
         CASE WHEN l1.price IS NOT NULL THEN 1 WHEN l2.price IS NOT NULL THEN 2
              WHEN l3.price IS NOT NULL THEN 3 WHEN l4.price IS NOT NULL THEN 4
              WHEN l5.price IS NOT NULL THEN 5 WHEN l6.price IS NOT NULL THEN 6 END AS price_level
  FROM (SELECT *, CASE WHEN city = '海川' AND quarter <> '2018Q1' THEN '京原' ELSE city END AS lookup_city
        FROM projected_universe) u
  LEFT JOIN ladder l1 ON l1.level = 1 AND l1.pack_id = u.pack_id AND l1.quarter = u.quarter
                     AND l1.province = u.province AND l1.city = u.lookup_city
  LEFT JOIN ladder l2 ON l2.level = 2 AND l2.pack_id = u.pack_id AND l2.year = u.year
                     AND l2.province = u.province AND l2.city = u.lookup_city
  LEFT JOIN ladder l3 ON l3.level = 3 AND l3.pack_id = u.pack_id AND l3.quarter = u.quarter
                     AND l3.province = u.province
  LEFT JOIN ladder l4 ON l4.level = 4 AND l4.pack_id = u.pack_id AND l4.year = u.year
                     AND l4.province = u.province
  LEFT JOIN ladder l5 ON l5.level = 5 AND l5.pack_id = u.pack_id AND l5.quarter = u.quarter
  LEFT JOIN ladder l6 ON l6.level = 6 AND l6.pack_id = u.pack_id AND l6.year = u.year) x
WHERE price IS NOT NULL
