SELECT country_code, year, indicator_code, value FROM downloaded_fact
