-- Own posts flattened from landed responses.
WITH own AS (SELECT coalesce(json_extract_string(item, '$.id'), '') AS post_id, coalesce(json_extract_string(item, '$.message'), json_extract_string(item, '$.story'), '') AS message,
         coalesce(json_extract_string(item, '$.created_time'), '') AS created_time, coalesce(TRY_CAST(json_extract(item, '$.likes.summary.total_count') AS BIGINT), 0) AS likes,
         coalesce(TRY_CAST(json_extract(item, '$.comments.summary.total_count') AS BIGINT), 0) AS comments, coalesce(TRY_CAST(json_extract(item, '$.shares.count') AS BIGINT), 0) AS shares FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'own_posts' AND json_extract(body, '$.error') IS NULL))
SELECT * FROM own
