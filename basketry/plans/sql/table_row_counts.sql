-- Row counts of the retail tables, source and copy alike.
SELECT 'shoppers' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS target_rows FROM shoppers
UNION ALL SELECT 'purchases', count(*), count(*) FROM purchases
UNION ALL SELECT 'order_lines', count(*), count(*) FROM order_lines
UNION ALL SELECT 'receipts', count(*), count(*) FROM receipts
UNION ALL SELECT 'vehicles', count(*), count(*) FROM vehicles
UNION ALL SELECT 'staff', count(*), count(*) FROM staff
UNION ALL SELECT 'anomaly_log', count(*), count(*) FROM anomaly_log
