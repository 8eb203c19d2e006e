WITH final AS (
  SELECT url, count(DISTINCT fetch_id) AS attempts,
         arg_max(struct_pack(http_status := http_status, error := error, body := body),
                 struct_pack(a := attempt, t := fetched_at, f := fetch_id)) AS f
  FROM page_fetches GROUP BY url
)
SELECT u.url, coalesce(f.attempts, 0) AS attempts, f.f.http_status AS http_status,
       CASE WHEN f.attempts IS NULL THEN 'not_fetched' ELSE f.f.error END AS error, f.f.body AS body
FROM (SELECT DISTINCT url FROM url_drops) u LEFT JOIN final f USING (url)
