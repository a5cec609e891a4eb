-- include: projected_universe
SELECT * FROM projected_universe
