-- include: projected_sample
SELECT * FROM projected_sample
