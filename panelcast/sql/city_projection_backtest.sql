-- Every sampled city against every other one of its tier.
-- include: donor_sales
-- include: slope_cap
-- include: quarterly_donors
SELECT s.quarter, s.province, s.city, s.tier, count(m.city) AS n_donors, s.sales,
       sum(coalesce(d.sales, 0) * m.slope) AS sales_est, sum(coalesce(d.sales, 0) * m.slope) / nullif(s.sales, 0) AS ratio
FROM quarterly_donors s
LEFT JOIN (
  SELECT a.province AS t_province, a.city AS t_city, a.tier, b.province, b.city,
         least(coalesce(a.city_size / nullif(b.city_size, 0), 1), (SELECT p90 FROM slope_cap)) AS slope,
         abs(a.city_size - b.city_size) = min(abs(a.city_size - b.city_size)) OVER (PARTITION BY a.province, a.city, a.tier) AS nearest
  FROM (SELECT DISTINCT province, city, tier, city_size FROM donor_sales) a
  JOIN (SELECT DISTINCT province, city, tier, city_size FROM donor_sales) b
    ON b.tier = a.tier AND (b.province, b.city) <> (a.province, a.city)) m
  ON m.nearest AND m.t_province = s.province AND m.t_city = s.city AND m.tier = s.tier
LEFT JOIN quarterly_donors d ON d.quarter = s.quarter AND d.province = m.province AND d.city = m.city AND d.tier = m.tier
GROUP BY s.quarter, s.province, s.city, s.tier, s.sales
