-- Rank correlation by average ranks, only for groups with no null on either side.
-- include: grid
-- include: fit
SELECT f.month, f.segment, f.pack_id, f.slope, 0.0 AS intercept, r.spearman
FROM fit f
LEFT JOIN (
  SELECT month, segment, pack_id,
         CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
              THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
  FROM (SELECT g.month, g.segment, g.pack_id,
               rank() OVER (PARTITION BY g.month, g.segment, g.pack_id ORDER BY g.sales)
                 + (count(*) OVER (PARTITION BY g.month, g.segment, g.pack_id, g.sales) - 1) / 2.0 AS rx,
               rank() OVER (PARTITION BY g.month, g.segment, g.pack_id ORDER BY g.size * f.slope)
                 + (count(*) OVER (PARTITION BY g.month, g.segment, g.pack_id, g.size * f.slope) - 1) / 2.0 AS ry
        FROM grid g JOIN fit f ON f.month = g.month AND f.segment = g.segment AND f.pack_id = g.pack_id
        WHERE (g.month, g.segment, g.pack_id) IN (
          SELECT month, segment, pack_id FROM grid g2
          JOIN fit f2 USING (month, segment, pack_id)
          GROUP BY month, segment, pack_id
          HAVING count(*) = count(g2.sales) AND count(*) = count(g2.size * f2.slope))) q
  GROUP BY month, segment, pack_id) r
  ON r.month = f.month AND r.segment = f.segment AND r.pack_id = f.pack_id
