-- Pairs of SKUs found together in two orders or more.
WITH b AS (SELECT DISTINCT order_id, sku FROM order_lines WHERE sku IS NOT NULL),
n AS (SELECT sku, count(*) AS orders FROM b GROUP BY sku),
pairs AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders_together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL HAVING count(*) >= 2)
SELECT sku_a, sku_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (a.orders::DOUBLE * c.orders) AS lift
FROM pairs JOIN n a ON a.sku = sku_a JOIN n c ON c.sku = sku_b
