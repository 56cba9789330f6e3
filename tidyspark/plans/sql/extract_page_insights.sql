-- Daily page metrics flattened from landed responses.
WITH parents AS (
  SELECT DISTINCT kind, id, name FROM (
    SELECT 'page' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'pages' AND json_extract(body, '$.error') IS NULL)
    UNION ALL
    SELECT 'ad_account' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'ad_accounts' AND json_extract(body, '$.error') IS NULL)
  )
), metrics AS (
  SELECT x.parent_id, coalesce(json_extract_string(item, '$.name'), '') AS metric, unnest(CAST(json_extract(item, '$.values') AS JSON[])) AS v
  FROM (SELECT parent_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'page_insights' AND json_extract(body, '$.error') IS NULL) x
)
SELECT p.name AS page_name, m.parent_id AS page_id, m.metric,
       coalesce(TRY_CAST(json_extract(v, '$.value') AS DOUBLE), 0.0) AS value, coalesce(json_extract_string(v, '$.end_time'), '') AS end_time
FROM metrics m JOIN parents p ON p.kind = 'page' AND p.id = m.parent_id
