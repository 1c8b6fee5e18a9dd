-- Definitions that the statements share. DuckDB evaluates only those that a statement uses.
WITH fact AS (SELECT * FROM fact_indicator_value),

members AS (SELECT * FROM dim_country WHERE is_eu27 = 1 AND is_aggregate = 0),

-- A value times its indicator's sense is smaller the better it is.
senses AS (
    SELECT indicator_code, CASE direction WHEN 'lower' THEN 1 ELSE -1 END AS sense
    FROM dim_indicator
    WHERE direction IN ('lower', 'higher')
),

cells AS (SELECT country_code, year, indicator_code, max(value) AS value FROM fact GROUP BY ALL),

valued_cells AS (SELECT * FROM cells WHERE value IS NOT NULL),

member_values AS (SELECT * FROM valued_cells SEMI JOIN members USING (country_code)),

directed_values AS (SELECT * FROM member_values JOIN senses USING (indicator_code)),

member_ends AS (
    SELECT country_code, indicator_code, early.value AS start_value, late.value AS end_value
    FROM member_values early
    JOIN member_values late USING (country_code, indicator_code)
    WHERE early.year = 2013 AND late.year = 2024
),

steps AS (
    SELECT country_code, indicator_code, late.year, late.value - early.value AS step
    FROM valued_cells early
    JOIN valued_cells late USING (country_code, indicator_code)
    WHERE late.year = early.year + 1
),

tagged_rows AS (
    SELECT
        *,
        CASE WHEN country_code = 'PL' THEN value END AS of_focus,
        CASE WHEN country_code IN (SELECT country_code FROM members) THEN value END AS of_member
    FROM fact
),

period_rows AS (
    SELECT *, year::VARCHAR AS period FROM tagged_rows
    UNION ALL
    SELECT *, 'all' FROM tagged_rows
),

period_means AS (
    SELECT
        indicator_code, period, country_code,
        exact_mean(of_member) AS member_mean, exact_mean(of_focus) AS focus_mean
    FROM period_rows
    GROUP BY ALL
),

yearly_means AS (
    SELECT
        indicator_code, year,
        exact_mean(of_focus) AS focus_value, exact_mean(of_member) AS peer_mean
    FROM tagged_rows
    GROUP BY ALL
),

-- Each subject's mean in 2013 and 2024, and the percent change.
anchors AS (
    SELECT *, percent_change(early, late) AS change
    FROM (
        SELECT
            indicator_code, subject,
            max(mean) FILTER (year = 2013) AS early, max(mean) FILTER (year = 2024) AS late
        FROM (
            SELECT indicator_code, year, 'focus' AS subject, focus_value AS mean FROM yearly_means
            UNION ALL
            SELECT indicator_code, year, 'peers', peer_mean FROM yearly_means
        )
        GROUP BY ALL
    )
),

file_lines AS (
    SELECT
        file_id, dataset, downloaded_at, line_no,
        regexp_replace(line, '\r$', '') AS text, string_split(text, chr(9)) AS fields
    FROM (
        SELECT
            * EXCLUDE (content, lines),
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(content, chr(10)) AS lines FROM tsv_files)
    )
),

staged_lines AS (
    SELECT 'emissions' AS dataset, * FROM stg_emissions
    UNION ALL
    SELECT 'renewables', * FROM stg_renewables
),

-- One row per year of every line of the files and of the staging tables, which have no file_id.
wide_fields AS (
    SELECT
        * EXCLUDE (fields),
        string_split(raw_key, ',') AS pieces,
        trim(fields[year - 2012], ' ' || chr(13)) AS field,
        CASE WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?( +[a-z]+)?')
            THEN try_cast(split_part(field, ' ', 1) AS DECIMAL(12, 3))
        END AS value
    FROM (
        SELECT file_id, downloaded_at, dataset, fields[1] AS raw_key, fields[2:] AS fields
        FROM file_lines
        WHERE line_no > 1
        UNION ALL
        SELECT NULL, NULL, dataset, raw_key, [*COLUMNS('^y20')] FROM staged_lines
    ), (SELECT range::INTEGER AS year FROM range(2013, 2025))
),

headline_rows AS (
    SELECT
        pieces[-1] AS country_code,
        year,
        CASE [dataset, pieces[2], pieces[3]]
            WHEN ['emissions', 'TOTX4_MEMO', 'T_HAB'] THEN 'GHG_PC'
            WHEN ['renewables', 'REN', 'PC'] THEN 'REN_SHARE'
        END AS indicator_code,
        value, file_id, downloaded_at
    FROM wide_fields
    WHERE indicator_code IS NOT NULL AND pieces[-1] IN (SELECT country_code FROM dim_country)
),

staged_fact AS (
    SELECT country_code, year, indicator_code, value FROM headline_rows WHERE file_id IS NULL
),

downloaded_fact AS (SELECT * FROM headline_rows WHERE file_id IS NOT NULL),

revisions AS (
    SELECT DISTINCT * EXCLUDE (note)
    FROM value_revisions
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
),

revised_cells AS (
    SELECT country_code, year, indicator_code, value, revision_id
    FROM (SELECT * FROM cells UNION ALL BY NAME SELECT * FROM revisions)
    QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY country_code, indicator_code, year
        ORDER BY published_at DESC NULLS LAST, revision_id DESC
    )
),

-- The indicators and years of the fact that each selection keeps.
selected_sections AS (
    SELECT selection_id, country_codes, indicator_code, year
    FROM report_selections, (SELECT DISTINCT indicator_code, year FROM fact)
    WHERE (coalesce(len(indicator_codes), 0) = 0 OR list_contains(indicator_codes, indicator_code))
        AND year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
),

selected_indicators AS (
    SELECT selection_id, min(indicator_code) AS indicator_code
    FROM selected_sections
    JOIN fact USING (indicator_code, year)
    WHERE coalesce(len(country_codes), 0) = 0 OR list_contains(country_codes, country_code)
    GROUP BY ALL
    HAVING count(DISTINCT indicator_code) = 1
)
