SELECT DISTINCT url FROM url_drops
WHERE url NOT IN (SELECT source_url FROM articles WHERE source_url IS NOT NULL)
