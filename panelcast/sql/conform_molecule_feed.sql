-- include: molecule_feed
SELECT * FROM molecule_feed
