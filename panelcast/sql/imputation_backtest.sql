-- The short gap's steps on the panel without the city's rows from 2019-07 on: all pairs of profiles, three donors, growth, estimates.
-- include: panel
SELECT * FROM (
WITH seen AS (
  SELECT *, CASE WHEN city = '穗阳' THEN 1 ELSE 0 END AS is_target FROM panel
  WHERE (city = '穗阳' AND month < '201907') OR (city <> '穗阳' AND province IS DISTINCT FROM '海川')
), months AS (SELECT DISTINCT month FROM seen WHERE month BETWEEN '201801' AND '201909'
), profiles AS (
  SELECT f.facility_id, f.is_target, m.month, coalesce(s.sales, 0) AS sales
  FROM (SELECT DISTINCT facility_id, is_target FROM seen WHERE month BETWEEN '201801' AND '201909') f CROSS JOIN months m
  LEFT JOIN (SELECT facility_id, month, sum(sales) AS sales FROM seen GROUP BY ALL) s ON s.facility_id = f.facility_id AND s.month = m.month
), spread AS (SELECT month, stddev_samp(sales) AS s FROM profiles WHERE is_target = 0 GROUP BY month
), near AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY distance, donor_id) AS rank
  FROM (SELECT t.facility_id AS target_id, d.facility_id AS donor_id,
               round(sqrt(sum(CASE WHEN s.s > 0 THEN pow((t.sales - d.sales) / s.s, 2) ELSE 0 END)), 9) AS distance
        FROM profiles t JOIN profiles d ON d.month = t.month AND d.is_target = 0 JOIN spread s ON s.month = t.month
        WHERE t.is_target = 1 GROUP BY ALL) p
  QUALIFY rank <= 3
), r AS (
  SELECT target_id, max(1 / (distance + 1)) FILTER (WHERE rank = 1) AS r1, coalesce(max(1 / (distance + 1)) FILTER (WHERE rank = 2), 0) AS r2,
         coalesce(max(1 / (distance + 1)) FILTER (WHERE rank = 3), 0) AS r3
  FROM near GROUP BY target_id
), w AS (
  SELECT *, r1 / (r1 + r2 + r3) AS w1, r2 / (r1 / (r1 + r2 + r3) + r2 + r3) AS w2 FROM r
), series AS (
  SELECT n.target_id, d.molecule, d.month,
         sum(d.sales * CASE n.rank WHEN 1 THEN w1 WHEN 2 THEN w2 ELSE r3 / (w1 + w2 + r3) END) AS series
  FROM near n JOIN w ON w.target_id = n.target_id JOIN seen d ON d.facility_id = n.donor_id AND d.is_target = 0
  GROUP BY ALL
), capped AS (
  SELECT b.*, least(coalesce(CASE WHEN s.series <> 0 THEN coalesce(n.series, 0) / s.series END, 1), 3) AS g
  FROM seen b
  LEFT JOIN series s ON s.target_id = b.facility_id AND s.molecule IS NOT DISTINCT FROM b.molecule AND s.month = b.month
  LEFT JOIN series n ON n.target_id = b.facility_id AND n.molecule IS NOT DISTINCT FROM b.molecule AND n.month = '2019' || substr(b.month, 5)
  WHERE b.is_target = 1 AND b.month BETWEEN '201807' AND '201809'
), q AS (SELECT quantile_cont(g, 0.25) AS lo, quantile_cont(g, 0.75) AS hi, quantile_cont(g, 0.9) AS top FROM capped
), middle AS (SELECT avg(g) AS mean FROM capped, q WHERE g BETWEEN lo AND hi
), est AS (
  SELECT '2019' || substr(month, 5) AS month, facility_id, pack_id, sum(units * f) AS units, sum(sales * f) AS sales
  FROM (SELECT c.*, CASE WHEN g > top THEN mean ELSE g END AS f FROM capped c, q, middle) x
  GROUP BY 1, 2, 3 HAVING sum(units * f) > 0 AND sum(sales * f) > 0
)
SELECT coalesce(e.month, a.month) AS month, coalesce(e.facility_id, a.facility_id) AS facility_id, coalesce(e.pack_id, a.pack_id) AS pack_id,
       coalesce(e.units, 0) AS units_est, coalesce(e.sales, 0) AS sales_est, coalesce(a.units, 0) AS units_actual, coalesce(a.sales, 0) AS sales_actual
FROM est e
FULL JOIN (SELECT * FROM panel WHERE city = '穗阳' AND month BETWEEN '201907' AND '201909') a
  ON a.month = e.month AND a.facility_id = e.facility_id AND a.pack_id = e.pack_id
) t
