-- Vehicle listings of model year 2018 or later.
SELECT * FROM vehicles WHERE "Year" >= 2018
