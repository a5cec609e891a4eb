-- Sequential weights: w_i = r_i / (sum of earlier w + sum of r from i on), k = 3.
-- include: edges
SELECT e.cohort, e.target_id, CAST(e.rank AS INTEGER) AS rank, e.donor_id, e.distance,
       CASE e.rank WHEN 1 THEN w.w1 WHEN 2 THEN w.w2 ELSE w.w3 END AS weight
FROM edges e
JOIN (SELECT *, r3 / (w1 + w2 + r3) AS w3 FROM (
        SELECT *, r2 / (w1 + r2 + coalesce(r3, 0)) AS w2 FROM (
          SELECT *, r1 / (r1 + coalesce(r2, 0) + coalesce(r3, 0)) AS w1 FROM (
            SELECT cohort, target_id,
                   max(CASE WHEN rank = 1 THEN 1 / (distance + 1) END) AS r1,
                   max(CASE WHEN rank = 2 THEN 1 / (distance + 1) END) AS r2,
                   max(CASE WHEN rank = 3 THEN 1 / (distance + 1) END) AS r3
            FROM edges GROUP BY cohort, target_id) a) b) c) w
  ON w.cohort = e.cohort AND w.target_id = e.target_id
