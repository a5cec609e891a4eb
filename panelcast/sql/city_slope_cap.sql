-- include: slope_cap
SELECT * FROM slope_cap
