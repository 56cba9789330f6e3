-- Page posts flattened from landed responses, with their page.
WITH parents AS (
  SELECT DISTINCT kind, id, name FROM (
    SELECT 'page' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'pages' AND json_extract(body, '$.error') IS NULL)
    UNION ALL
    SELECT 'ad_account' AS kind, coalesce(json_extract_string(item, '$.id'), '') AS id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'ad_accounts' AND json_extract(body, '$.error') IS NULL)
  )
), posts AS (
  SELECT p.name AS page_name, x.parent_id AS page_id, coalesce(json_extract_string(item, '$.id'), '') AS post_id, coalesce(json_extract_string(item, '$.message'), json_extract_string(item, '$.story'), '') AS message,
         coalesce(json_extract_string(item, '$.created_time'), '') AS created_time, coalesce(TRY_CAST(json_extract(item, '$.likes.summary.total_count') AS BIGINT), 0) AS likes,
         coalesce(TRY_CAST(json_extract(item, '$.comments.summary.total_count') AS BIGINT), 0) AS comments, coalesce(TRY_CAST(json_extract(item, '$.shares.count') AS BIGINT), 0) AS shares
  FROM (SELECT parent_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'page_posts' AND json_extract(body, '$.error') IS NULL) x JOIN parents p ON p.kind = 'page' AND p.id = x.parent_id
)
SELECT * FROM posts
