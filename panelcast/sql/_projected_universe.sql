-- include: expanded
-- include: slope_cap
-- include: projected_sample
-- include: donor_sales
SELECT year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id, sum(sales) AS sales FROM (
  SELECT year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id, sales FROM projected_sample
  UNION ALL
  SELECT year, month, quarter, t_province AS province, t_city AS city, atc4, nfc, molecule, product, pack_id,
         sales * CASE WHEN slope > c.p90 THEN c.p90 ELSE slope END AS sales
  FROM expanded, slope_cap c
  WHERE t_city NOT IN (SELECT city FROM donor_sales)
    AND sales * CASE WHEN slope > c.p90 THEN c.p90 ELSE slope END > 0) u
GROUP BY year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id
