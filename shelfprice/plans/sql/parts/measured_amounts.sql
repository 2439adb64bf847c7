-- Each column is first a list with the matches of each spelling; the last non-empty one counts.
WITH matches AS (
    SELECT
        dataset,
        sample_id,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*lbs?\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*pounds?\b', 1)
        ] AS weight_lbs,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*oz\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*ounces?\b', 1)
        ] AS weight_oz,
        [regexp_extract_all(bounded, '(\d+\.?\d*)\s*kg\b', 1)] AS weight_kg,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*g\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*grams?\b', 1)
        ] AS weight_g,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*fl\s*oz\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*fluid\s*ounces?\b', 1)
        ] AS volume_fl_oz,
        [regexp_extract_all(bounded, '(\d+\.?\d*)\s*ml\b', 1)] AS volume_ml,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*l\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*liters?\b', 1)
        ] AS volume_l,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*gallons?\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*gal\b', 1)
        ] AS volume_gal,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*inches?\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*in\b', 1)
        ] AS size_inches,
        [
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*feet\b', 1),
            regexp_extract_all(bounded, '(\d+\.?\d*)\s*ft\b', 1)
        ] AS size_feet,
        [regexp_extract_all(bounded, '(\d+\.?\d*)\s*cm\b', 1)] AS size_cm,
        [regexp_extract_all(bounded, '(\d+\.?\d*)\s*mm\b', 1)] AS size_mm,
        [
            regexp_extract_all(bounded, 'pack of (\d+)', 1),
            regexp_extract_all(bounded, '(\d+)[-\s]pack', 1)
        ] AS pack_count,
        [
            regexp_extract_all(bounded, '(\d+)\s*count', 1),
            regexp_extract_all(bounded, '(\d+)\s*ct\b', 1)
        ] AS item_count,
        [
            regexp_extract_all(bounded, '(\d+)\s*pcs?\b', 1),
            regexp_extract_all(bounded, '(\d+)\s*pieces?\b', 1)
        ] AS piece_count,
        [regexp_extract_all(bounded, 'set of (\d+)', 1)] AS set_count,
        [regexp_extract_all(bounded, 'value:\s*(\d+\.?\d*)', 1)] AS value_number
    FROM ${catalog_texts}
)
SELECT
    dataset,
    sample_id,
    list_avg(
        list_filter(COLUMNS(* EXCLUDE (dataset, sample_id)), lambda found: found <> [])[-1]::DOUBLE[]
    )
FROM matches
