-- Brute force: every universe city against every donor of its tier, smallest gap kept.
-- include: projected_sample
-- include: tiers
-- include: city_universe
SELECT province, city, tier, donor_province, donor_city, slope FROM (
  SELECT u.province, u.city, u.tier, d.province AS donor_province, d.city AS donor_city,
         coalesce(u.size / nullif(d.size, 0), 1) AS slope,
         abs(u.size - d.size) AS gap,
         min(abs(u.size - d.size)) OVER (PARTITION BY u.province, u.city, u.tier) AS best
  FROM city_universe u
  JOIN (SELECT du.province, du.city, du.tier, du.size
        FROM (SELECT DISTINCT c.province, c.city, coalesce(t.tier, 1) AS tier
              FROM (SELECT DISTINCT province, city FROM projected_sample) c
              LEFT JOIN tiers t ON t.city = c.city) dc
        JOIN city_universe du ON du.province = dc.province AND du.city = dc.city AND du.tier = dc.tier) d
    ON d.tier = u.tier) x
WHERE gap = best
