-- Listings and asking-price range per make and model year, each listing once.
WITH l AS (SELECT DISTINCT vehicle_id, make, "Year", price FROM vehicles)
SELECT make, "Year", CAST(count(*) AS BIGINT) AS listings, min(price) AS min_price,
       CAST(sum(price) AS DOUBLE) / count(price) AS mean_price, max(price) AS max_price
FROM l GROUP BY make, "Year"
