-- include: neighbors
-- include: cohorts
SELECT e.cohort, e.target_id, ds.molecule, ds.month, sum(e.weight * ds.sales) AS series
FROM neighbors e
JOIN (SELECT cohort, facility_id AS donor_id, molecule, month, sum(sales) AS sales FROM cohorts
      WHERE is_target = 0 GROUP BY cohort, facility_id, molecule, month) ds
  ON ds.cohort = e.cohort AND ds.donor_id = e.donor_id
GROUP BY e.cohort, e.target_id, ds.molecule, ds.month
