SELECT * FROM location_extract_rows
