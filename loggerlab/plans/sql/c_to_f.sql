-- Fahrenheit from Celsius on the exact decimal, half-even to one place.
SELECT reading_id, temp_c, temp_f,
       round_even(CAST(CAST(temp_c AS DECIMAL(12,4)) * 18 + 320 AS DOUBLE), 0) / 10 AS f_calc
FROM readings
