SELECT question AS request, answer AS response, coalesce(category, 'general') AS category
FROM qa_pairs
