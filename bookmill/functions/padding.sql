-- The characters that stripping removes.
SELECT string_agg(chr(code), '') AS pad FROM unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32]) AS codes(code)
