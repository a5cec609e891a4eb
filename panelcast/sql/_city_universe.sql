-- include: master
-- include: tiers
SELECT c.province, c.city, coalesce(t.tier, 1) AS tier, c.size, c.population
FROM (SELECT province, city, sum(size) AS size, sum(population) AS population FROM master
      GROUP BY province, city) c
LEFT JOIN tiers t ON t.city = c.city
