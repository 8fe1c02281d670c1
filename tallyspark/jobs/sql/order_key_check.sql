-- Declared-key violations of the order and user sheets.
SELECT 'order_sheet' AS table_name, 'order_id' AS key_column, (SELECT count(*) FROM order_sheet) AS row_count,
  (SELECT count(*) FROM order_sheet WHERE order_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT order_id FROM order_sheet WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS duplicated_keys,
  (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_sheet WHERE order_id IS NOT NULL) GROUP BY 1 HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'user_sheet', 'user_id', (SELECT count(*) FROM user_sheet),
  (SELECT count(*) FROM user_sheet WHERE user_id IS NULL),
  (SELECT count(*) FROM (SELECT user_id FROM user_sheet WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)),
  (SELECT count(*) FROM (SELECT user_id FROM (SELECT DISTINCT * FROM user_sheet WHERE user_id IS NOT NULL) GROUP BY 1 HAVING count(*) >= 2))
