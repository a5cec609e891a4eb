-- include: main_feed
SELECT * FROM main_feed
