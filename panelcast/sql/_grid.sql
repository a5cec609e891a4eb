-- The literal grid: every cell of a city times every frame facility of that city.
-- include: imputed_panel
-- include: frame_seg
SELECT g.*, CASE WHEN p.sales IS NOT NULL THEN p.sales WHEN g.is_sampled THEN 0 END AS sales
FROM (SELECT c.*, f.district, f.facility_id, f.segment, f.size, f.is_sampled
      FROM (SELECT DISTINCT year, month, quarter, province, city, atc4, nfc, molecule, product, pack_id FROM imputed_panel) c
      JOIN frame_seg f ON f.province = c.province AND f.city = c.city) g
LEFT JOIN imputed_panel p
  ON p.year IS NOT DISTINCT FROM g.year AND p.month IS NOT DISTINCT FROM g.month
 AND p.quarter IS NOT DISTINCT FROM g.quarter AND p.province IS NOT DISTINCT FROM g.province
 AND p.city IS NOT DISTINCT FROM g.city AND p.district IS NOT DISTINCT FROM g.district
 AND p.facility_id IS NOT DISTINCT FROM g.facility_id AND p.atc4 IS NOT DISTINCT FROM g.atc4
 AND p.nfc IS NOT DISTINCT FROM g.nfc AND p.molecule IS NOT DISTINCT FROM g.molecule
 AND p.product IS NOT DISTINCT FROM g.product AND p.pack_id IS NOT DISTINCT FROM g.pack_id
