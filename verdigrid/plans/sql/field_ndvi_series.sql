SELECT * FROM field_series
