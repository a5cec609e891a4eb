-- include: matches
-- include: donor_sales
SELECT m.province AS t_province, m.city AS t_city, m.slope, s.*
FROM matches m
JOIN donor_sales s ON s.province = m.donor_province AND s.city = m.donor_city AND s.tier = m.tier
