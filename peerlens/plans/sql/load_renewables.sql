SELECT * FROM staged_fact WHERE indicator_code = 'REN_SHARE'
