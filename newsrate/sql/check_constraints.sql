SELECT 'articles' AS table_name, article_id AS row_id, 'article_text_null' AS rule FROM articles WHERE article_text IS NULL
UNION ALL
SELECT 'articles', article_id, 'source_url_duplicate' FROM articles
WHERE source_url IN (SELECT source_url FROM articles WHERE source_url IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'articles', article_id, 'article_id_duplicate' FROM articles
WHERE article_id IN (SELECT article_id FROM articles GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'company_impacts', impact_id, 'company_name_null' FROM company_impacts WHERE company_name IS NULL
UNION ALL
SELECT 'company_impacts', impact_id, 'rating_null' FROM company_impacts WHERE impact_rating IS NULL
UNION ALL
SELECT 'company_impacts', impact_id, 'rating_range' FROM company_impacts WHERE impact_rating NOT BETWEEN 1 AND 10
UNION ALL
SELECT 'company_impacts', impact_id, 'article_missing' FROM company_impacts
WHERE article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL)
UNION ALL
SELECT 'company_impacts', impact_id, 'impact_id_duplicate' FROM company_impacts
WHERE impact_id IN (SELECT impact_id FROM company_impacts GROUP BY 1 HAVING count(*) > 1)
