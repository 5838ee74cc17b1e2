-- Every staff row, unchanged.
SELECT * FROM staff
