-- include: grid
-- include: fit
SELECT year, month, quarter, province, city, district, atc4, nfc, molecule, product, pack_id, sum(final) AS sales FROM (
  SELECT g.*, CASE WHEN g.sales IS NOT NULL THEN g.sales
                   WHEN g.size * f.slope < 0 THEN 0 ELSE g.size * f.slope END AS final
  FROM grid g LEFT JOIN fit f ON f.month = g.month AND f.segment = g.segment AND f.pack_id = g.pack_id) x
WHERE final > 0
GROUP BY year, month, quarter, province, city, district, atc4, nfc, molecule, product, pack_id
