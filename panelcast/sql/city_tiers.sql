-- include: tiers
SELECT * FROM tiers
