SELECT i.impact_id, i.article_id, i.company_name, i.ticker, i.impact_rating, i.reasoning, i.run_id
FROM company_impacts i
WHERE EXISTS (SELECT 1 FROM articles a WHERE a.article_id = i.article_id AND a.run_id IS NOT DISTINCT FROM i.run_id)
