-- Every reading, as exported.
SELECT * FROM readings
