-- Celsius from Fahrenheit on the exact decimal, half-even to one place.
SELECT reading_id, temp_f, temp_c,
       round_even(CAST((CAST(temp_f AS DECIMAL(12,4)) - 32) * 500000 AS DOUBLE) / 90000, 0) / 10 AS c_calc
FROM readings
