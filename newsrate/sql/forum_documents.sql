WITH items AS (
  SELECT p.payload_id, p.fetched_at, unnest(CAST(json_extract(p.payload, '$.stories') AS JSON[])) AS s
  FROM api_payloads p WHERE p.source_name = 'forum_front_page'
), latest AS (
  SELECT s, row_number() OVER (PARTITION BY CAST(json_extract_string(s, '$.id') AS BIGINT)
                               ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM items
), stories AS (
  SELECT CAST(json_extract_string(s, '$.id') AS BIGINT) AS story_id, json_extract_string(s, '$.title') AS title,
         json_extract_string(s, '$.url') AS url, CAST(json_extract_string(s, '$.time') AS BIGINT) AS posted,
         json_extract_string(s, '$.text') AS story_text, CAST(json_extract(s, '$.comments') AS JSON[]) AS comments
  FROM latest WHERE rn = 1
)
SELECT story_id, title, url, to_timestamp(posted) AS posted_at,
       CASE WHEN length(story_text) >= 200 THEN story_text
            ELSE array_to_string(list_concat(
                   CASE WHEN story_text IS NOT NULL AND story_text <> '' THEN [story_text] ELSE [] END,
                   coalesce((SELECT list(json_extract_string(c, '$.text')
                                         ORDER BY CAST(json_extract_string(c, '$.pos') AS INTEGER))
                             FROM unnest(comments) AS u(c)
                             WHERE json_extract_string(c, '$.text') IS NOT NULL), [])),
                 chr(10) || chr(10))
       END AS text
FROM stories
