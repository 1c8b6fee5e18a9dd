SELECT
    file_id, dataset, f[1] AS raw_key,
    f[2] AS y2013, f[3] AS y2014, f[4] AS y2015, f[5] AS y2016, f[6] AS y2017, f[7] AS y2018,
    f[8] AS y2019, f[9] AS y2020, f[10] AS y2021, f[11] AS y2022, f[12] AS y2023, f[13] AS y2024
FROM (SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN fields] AS f FROM file_lines)
WHERE dataset IN ('emissions', 'renewables') AND line_no > 1 AND regexp_matches(text, '[^ \t]')
