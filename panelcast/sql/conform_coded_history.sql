-- include: coded_history
SELECT * FROM coded_history
