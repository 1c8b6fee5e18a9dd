SELECT * FROM fact WHERE indicator_code <> 'GHG_PC'
UNION ALL
SELECT * FROM staged_fact WHERE indicator_code = 'GHG_PC'
