-- Ad campaigns flattened from landed responses with their first insights record.
WITH parents AS (
  SELECT DISTINCT kind, id, name FROM (
    SELECT 'page' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'pages' AND json_extract(body, '$.error') IS NULL)
    UNION ALL
    SELECT 'ad_account' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'ad_accounts' AND json_extract(body, '$.error') IS NULL)
  )
), c AS (
  SELECT x.parent_id, item FROM (SELECT parent_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'campaigns' AND json_extract(body, '$.error') IS NULL) x
)
SELECT p.name AS account_name, c.parent_id AS account_id, coalesce(json_extract_string(item, '$.id'), '') AS campaign_id, coalesce(json_extract_string(item, '$.name'), '') AS campaign_name,
       coalesce(json_extract_string(item, '$.status'), '') AS status, coalesce(json_extract_string(item, '$.objective'), '') AS objective, coalesce(json_extract_string(item, '$.daily_budget'), '') AS daily_budget, coalesce(json_extract_string(item, '$.lifetime_budget'), '') AS lifetime_budget, coalesce(json_extract_string(item, '$.start_time'), '') AS start_time, coalesce(json_extract_string(item, '$.stop_time'), '') AS stop_time,
       coalesce(nullif(json_extract_string(item, '$.insights.data[0].impressions'), ''), '0') AS impressions, coalesce(nullif(json_extract_string(item, '$.insights.data[0].clicks'), ''), '0') AS clicks, coalesce(nullif(json_extract_string(item, '$.insights.data[0].spend'), ''), '0') AS spend, coalesce(nullif(json_extract_string(item, '$.insights.data[0].reach'), ''), '0') AS reach, coalesce(nullif(json_extract_string(item, '$.insights.data[0].ctr'), ''), '0') AS ctr, coalesce(nullif(json_extract_string(item, '$.insights.data[0].cpc'), ''), '0') AS cpc
FROM c JOIN parents p ON p.kind = 'ad_account' AND p.id = c.parent_id
