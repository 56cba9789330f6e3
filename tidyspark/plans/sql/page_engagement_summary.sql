-- Per-page engagement of flat page posts in the window.
WITH pp AS (
  SELECT *, likes + comments + shares AS total_interactions FROM (
  SELECT regexp_replace(coalesce(page_name, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS page_name, regexp_replace(coalesce(page_id, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS page_id, regexp_replace(coalesce(post_id, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS post_id, regexp_replace(coalesce(message, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS message, make_timestamp(epoch_us(coalesce(try_strptime(regexp_replace(created_time, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S%z'), try_strptime(regexp_replace(created_time, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S.%g%z')))) AS created_time,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(CAST(likes AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CAST(likes AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS likes, coalesce(CASE WHEN regexp_full_match(regexp_replace(CAST(comments AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CAST(comments AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS comments, coalesce(CASE WHEN regexp_full_match(regexp_replace(CAST(shares AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(CAST(shares AS VARCHAR), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0.0) AS shares
  FROM page_posts
  ) WHERE created_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
)
SELECT page_name, count(*)::BIGINT AS total_posts, CAST(sum(CAST(CAST(likes AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS total_likes, CAST(sum(CAST(CAST(comments AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS total_comments,
       CAST(sum(CAST(CAST(shares AS VARCHAR) AS DECIMAL(38,12))) AS DOUBLE) AS total_shares, (CASE WHEN count(total_interactions) > 0 THEN (sign((CAST(sum(CAST(CAST(total_interactions AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * 100)) * ((abs((CAST(sum(CAST(CAST(total_interactions AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * 100)) // ((count(total_interactions) * CAST(1000000000000 AS HUGEINT)))) + CASE WHEN 2 * (abs((CAST(sum(CAST(CAST(total_interactions AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * 100)) % ((count(total_interactions) * CAST(1000000000000 AS HUGEINT)))) > ((count(total_interactions) * CAST(1000000000000 AS HUGEINT))) OR (2 * (abs((CAST(sum(CAST(CAST(total_interactions AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * 100)) % ((count(total_interactions) * CAST(1000000000000 AS HUGEINT)))) = ((count(total_interactions) * CAST(1000000000000 AS HUGEINT))) AND (abs((CAST(sum(CAST(CAST(total_interactions AS VARCHAR) AS DECIMAL(38,12))) * 1000000000000 AS HUGEINT) * 100)) // ((count(total_interactions) * CAST(1000000000000 AS HUGEINT)))) % 2 = 1) THEN 1 ELSE 0 END))::DOUBLE / 100 END) AS avg_interactions
FROM pp GROUP BY 1
