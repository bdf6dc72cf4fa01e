SELECT * EXCLUDE (rows_checked) FROM {{core_check_results}}
