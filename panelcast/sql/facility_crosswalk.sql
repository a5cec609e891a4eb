-- include: crosswalk
SELECT * FROM crosswalk
