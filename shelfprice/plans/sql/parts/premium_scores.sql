SELECT
    dataset,
    sample_id,
    len(regexp_extract_all(
        bounded,
        '\b(premium|luxury|high-end|high end|exclusive|deluxe|elite|professional|gourmet|artisan'
        || '|handcrafted|limited edition|high quality|top quality|superior|finest|authentic'
        || '|genuine|award-winning|signature|designer|crafted|custom)\b'
    ))::INT AS premium_score
FROM ${catalog_texts}
