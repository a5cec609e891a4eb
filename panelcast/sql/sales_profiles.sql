-- include: profiles
SELECT * FROM profiles
