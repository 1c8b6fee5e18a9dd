SELECT country_code, year, indicator_code, value
FROM wide_fields line
JOIN dim_indicator mapping
    ON mapping.dataset = line.dataset AND series_item = pieces[2] AND series_unit = pieces[3]
JOIN dim_country ON country_code = pieces[-1]
WHERE file_id IS NULL AND len(pieces) >= 4
