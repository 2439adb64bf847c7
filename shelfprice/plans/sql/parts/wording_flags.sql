SELECT
    dataset,
    sample_id,
    regexp_matches(lowered, 'food|snack|sauce|spice|tea|coffee|juice|chocolate|candy')::INT
        AS is_food,
    regexp_matches(lowered, 'beauty|cosmetic|makeup|skincare|lotion|cream|shampoo')::INT
        AS is_beauty,
    regexp_matches(lowered, 'electronic|battery|cable|charger|device|gadget')::INT
        AS is_electronics,
    regexp_matches(lowered, 'shirt|dress|pants|clothing|apparel|fabric')::INT AS is_clothing,
    regexp_matches(lowered, 'home|kitchen|bathroom|bedroom|furniture|decor')::INT AS is_home,
    regexp_matches(lowered, 'health|vitamin|supplement|medicine|medical|therapy')::INT AS is_health,
    regexp_matches(lowered, 'toy|game|puzzle|doll|action figure|educational')::INT AS is_toys,
    regexp_matches(lowered, 'book|novel|guide|manual|textbook|magazine')::INT AS is_books,
    regexp_matches(lowered, 'sport|fitness|exercise|gym|outdoor|athletic')::INT AS is_sports,
    len([
        word FOR word IN ['premium', 'luxury', 'professional', 'deluxe', 'pro', 'advanced']
        IF contains(lowered, word)
    ])::INT AS luxury_keyword_count,
    len([
        word FOR word IN ['basic', 'budget', 'economy', 'value', 'cheap', 'affordable']
        IF contains(lowered, word)
    ])::INT AS budget_keyword_count,
    regexp_matches(content, 'brand:|by[\t-\r\x85\pZ]+[A-Z]')::INT AS has_brand_mention
FROM ${catalog_texts}
