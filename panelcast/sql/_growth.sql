-- include: series
SELECT b.cohort, b.target_id, b.molecule, b.month, coalesce(n.series, 0) / b.series AS growth
FROM series b
LEFT JOIN series n ON n.cohort = b.cohort AND n.target_id = b.target_id
                  AND n.molecule IS NOT DISTINCT FROM b.molecule
                  AND n.month = CAST(CAST(substr(b.month, 1, 4) AS INTEGER) + 1 AS VARCHAR) || substr(b.month, 5, 2)
WHERE b.series <> 0
