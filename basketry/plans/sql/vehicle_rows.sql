-- Every vehicle listing row, unchanged.
SELECT * FROM vehicles
