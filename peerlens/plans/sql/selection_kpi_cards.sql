WITH kept AS (
    SELECT
        selection_id,
        unnest([
            CASE WHEN year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year) THEN 0 END,
            CASE WHEN year IN (2013, 2024) THEN year END
        ]) AS period,
        of_focus,
        CASE WHEN coalesce(len(country_codes), 0) = 0 OR list_contains(country_codes, country_code)
            THEN of_member
        END AS of_peer
    FROM report_selections, (SELECT DISTINCT indicator_code FROM fact)
    JOIN tagged_rows USING (indicator_code)
    WHERE coalesce(len(indicator_codes), 0) = 0 OR list_contains(indicator_codes, indicator_code)
),
means AS (
    SELECT selection_id, period, exact_mean(of_focus) AS focus, exact_mean(of_peer) AS peer
    FROM kept
    GROUP BY ALL
),
cards AS (
    SELECT
        selection_id,
        unnest(['focus', 'peers', 'gap']) AS card,
        unnest([own.focus, own.peer, own.focus - own.peer]) AS amount,
        unnest(
            [percent_change(early.focus, late.focus), percent_change(early.peer, late.peer), NULL]
        ) AS change_percent
    FROM report_selections
    LEFT JOIN (SELECT * FROM means WHERE period = 0) own USING (selection_id)
    LEFT JOIN (SELECT * FROM means WHERE period = 2013) early USING (selection_id)
    LEFT JOIN (SELECT * FROM means WHERE period = 2024) late USING (selection_id)
)
SELECT
    selection_id, card, amount,
    CASE WHEN amount IS NOT NULL THEN concat(
        CASE WHEN card = 'gap' AND amount > 0 THEN '+' END,
        round(amount, 2),
        ' ',
        CASE WHEN card = 'gap' AND display_unit = '%' THEN 'p.p.' ELSE display_unit END
    ) END AS value_text,
    change_percent,
    abs(change_percent) || '%' AS change_text,
    CASE
        WHEN (card = 'gap' AND amount <= 0) OR change_percent < 0 THEN '↓'
        WHEN card <> 'gap' OR amount > 0 THEN '↑'
    END AS arrow,
    CASE arrow WHEN '↓' THEN '#2E7D32' WHEN '↑' THEN '#C0392B' END AS colour
FROM cards
LEFT JOIN selected_indicators USING (selection_id)
LEFT JOIN dim_indicator USING (indicator_code)
