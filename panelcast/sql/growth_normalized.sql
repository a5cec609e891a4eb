-- include: growth_normalized
SELECT * FROM growth_normalized
