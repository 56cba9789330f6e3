-- Raw online order profile.
WITH cols AS (

  SELECT 'order_date' AS column_name, 1 AS position, 'string' AS data_type, count_if(order_date IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'product_name' AS column_name, 2 AS position, 'string' AS data_type, count_if(product_name IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'category' AS column_name, 3 AS position, 'string' AS data_type, count_if(category IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'region' AS column_name, 4 AS position, 'string' AS data_type, count_if(region IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'quantity' AS column_name, 5 AS position, 'double' AS data_type, count_if(quantity IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'sales' AS column_name, 6 AS position, 'double' AS data_type, count_if(sales IS NULL)::BIGINT AS null_count FROM web_orders UNION ALL
  SELECT 'profit' AS column_name, 7 AS position, 'double' AS data_type, count_if(profit IS NULL)::BIGINT AS null_count FROM web_orders
), shape AS (SELECT count(*)::BIGINT AS row_count FROM web_orders),
dups AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows FROM (SELECT count(*) AS n FROM web_orders GROUP BY order_date, product_name, category, region, quantity, sales, profit))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, null_count, row_count, duplicate_rows FROM cols, shape, dups
