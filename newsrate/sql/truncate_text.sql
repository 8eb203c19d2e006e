SELECT article_id, substring(article_text, 1, 6000) AS text FROM articles
