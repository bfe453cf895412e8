-- The deal lines that are ticks.
SELECT * FROM ${parsed_lines} WHERE verdict = 'ok'
