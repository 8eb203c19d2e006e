WITH f AS (SELECT DISTINCT ON (fetch_id) * EXCLUDE (body) FROM page_fetches),
after4xx AS (
  SELECT x.fetch_id FROM f x
  WHERE EXISTS (SELECT 1 FROM f p WHERE p.url = x.url AND p.attempt = x.attempt - 1 AND p.http_status BETWEEN 400 AND 499)
),
per_url AS (SELECT host, url, count(*) AS n FROM f GROUP BY host, url),
gaps AS (
  SELECT host, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY host ORDER BY fetched_at) AS gap FROM f
)
SELECT h.host, h.fetches, u.urls, h.retries, h.retry_after_4xx, u.over_limit, g.min_gap_seconds
FROM (SELECT host, count(*) AS fetches, count(*) FILTER (attempt > 1) AS retries,
             count(*) FILTER (fetch_id IN (SELECT fetch_id FROM after4xx)) AS retry_after_4xx
      FROM f GROUP BY host) h
JOIN (SELECT host, count(*) AS urls, count(*) FILTER (n > 4) AS over_limit FROM per_url GROUP BY host) u USING (host)
JOIN (SELECT host, min(gap) / 1e6 AS min_gap_seconds FROM gaps GROUP BY host) g USING (host)
