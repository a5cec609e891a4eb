-- include: donor_history
SELECT * FROM donor_history
