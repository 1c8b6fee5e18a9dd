SELECT * FROM staged_fact WHERE indicator_code = 'GHG_PC'
