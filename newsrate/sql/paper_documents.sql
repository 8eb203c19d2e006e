WITH items AS (
  SELECT p.payload_id, p.fetched_at, unnest(CAST(json_extract(p.payload, '$.data') AS JSON[])) AS d
  FROM api_payloads p WHERE p.source_name = 'papers_finance'
), latest AS (
  SELECT d, row_number() OVER (PARTITION BY json_extract_string(d, '$.paperId')
                               ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM items
), fields AS (
  SELECT json_extract_string(d, '$.paperId') AS paper_id, json_extract_string(d, '$.title') AS title,
         coalesce(array_to_string(json_extract_string(d, '$.authors[*].name'), ', '), '') AS authors,
         json_extract_string(d, '$.abstract') AS abstract, nullif(json_extract_string(d, '$.venue'), '') AS venue,
         CAST(json_extract_string(d, '$.year') AS INTEGER) AS year
  FROM latest WHERE rn = 1
)
SELECT paper_id, title, authors, abstract, venue, year,
       CASE WHEN abstract IS NULL THEN title ELSE title || chr(10) || chr(10) || abstract END AS text
FROM fields
