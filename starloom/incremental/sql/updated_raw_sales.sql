SELECT COLUMNS('^sls_') FROM sales_and_sendings WHERE stays
