SELECT i.impact_id, i.article_id, i.company_name, i.ticker, i.impact_rating, a.source_url, a.published_time
FROM company_impacts i JOIN articles a USING (article_id)
