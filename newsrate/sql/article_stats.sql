SELECT a.article_id, length(a.article_text)::BIGINT AS chars,
       coalesce(s.impacts, 0)::BIGINT AS impacts, coalesce(s.tickers, 0)::BIGINT AS tickers
FROM articles a
LEFT JOIN (SELECT article_id, count(*) AS impacts, count(DISTINCT ticker) AS tickers
           FROM company_impacts GROUP BY article_id) s USING (article_id)
