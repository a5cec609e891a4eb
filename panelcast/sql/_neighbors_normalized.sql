-- include: edges
SELECT cohort, target_id, CAST(rank AS INTEGER) AS rank, donor_id, distance,
       (1 / (distance + 1)) / sum(1 / (distance + 1)) OVER (PARTITION BY cohort, target_id) AS weight
FROM edges
