-- include: short_gap
SELECT * FROM short_gap
