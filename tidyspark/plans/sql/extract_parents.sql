-- Listed pages and ad accounts.
WITH parents AS (
  SELECT DISTINCT kind, id, name FROM (
    SELECT 'page' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'pages' AND json_extract(body, '$.error') IS NULL)
    UNION ALL
    SELECT 'ad_account' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'ad_accounts' AND json_extract(body, '$.error') IS NULL)
  )
)
SELECT * FROM parents
