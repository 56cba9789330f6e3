-- Raw chocolate shipment profile.
WITH cols AS (

  SELECT 'sales_person' AS column_name, 1 AS position, 'string' AS data_type, count_if(sales_person IS NULL)::BIGINT AS null_count FROM choco_shipments UNION ALL
  SELECT 'country' AS column_name, 2 AS position, 'string' AS data_type, count_if(country IS NULL)::BIGINT AS null_count FROM choco_shipments UNION ALL
  SELECT 'product' AS column_name, 3 AS position, 'string' AS data_type, count_if(product IS NULL)::BIGINT AS null_count FROM choco_shipments UNION ALL
  SELECT 'date' AS column_name, 4 AS position, 'string' AS data_type, count_if(date IS NULL)::BIGINT AS null_count FROM choco_shipments UNION ALL
  SELECT 'amount' AS column_name, 5 AS position, 'string' AS data_type, count_if(amount IS NULL)::BIGINT AS null_count FROM choco_shipments UNION ALL
  SELECT 'boxes_shipped' AS column_name, 6 AS position, 'double' AS data_type, count_if(boxes_shipped IS NULL)::BIGINT AS null_count FROM choco_shipments
), shape AS (SELECT count(*)::BIGINT AS row_count FROM choco_shipments),
dups AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows FROM (SELECT count(*) AS n FROM choco_shipments GROUP BY sales_person, country, product, date, amount, boxes_shipped))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, null_count, row_count, duplicate_rows FROM cols, shape, dups
