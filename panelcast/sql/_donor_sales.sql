-- include: projected_sample
-- include: tiers
-- include: city_universe
SELECT s.year, s.month, s.quarter, s.province, s.city, s.atc4, s.nfc, s.molecule, s.product, s.pack_id,
       s.tier, u.size AS city_size, s.sales
FROM (SELECT c.*, coalesce(t.tier, 1) AS tier
      FROM (SELECT year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id, sum(sales) AS sales FROM projected_sample GROUP BY year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id) c
      LEFT JOIN tiers t ON t.city = c.city) s
JOIN city_universe u ON u.province = s.province AND u.city = s.city AND u.tier = s.tier
