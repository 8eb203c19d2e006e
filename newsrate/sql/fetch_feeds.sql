SELECT feed_order, feed_url, http_status,
       CASE WHEN error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body IS NULL THEN 'transport_error'
            ELSE 'ok' END AS status
FROM feed_fetches
