-- Friends flattened from landed responses.
SELECT coalesce(json_extract_string(item, '$.id'), '') AS friend_id, coalesce(json_extract_string(item, '$.name'), '') AS name FROM (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS item
  FROM api_pages WHERE endpoint = 'friends' AND json_extract(body, '$.error') IS NULL)
