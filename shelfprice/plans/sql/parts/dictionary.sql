SELECT DISTINCT
    list_name AS category,
    lower(term) AS keyword,
    min(list_rank) OVER (PARTITION BY list_name) AS rank
FROM word_lists
WHERE list_kind = 'category'
QUALIFY term <> ''
