-- include: projected_sample_scope
SELECT * FROM projected_sample_scope
