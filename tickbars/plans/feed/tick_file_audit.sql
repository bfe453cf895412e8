SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no,
       bool_and(verdict IN ('ok', 'header', 'moment_length'))
           OVER (PARTITION BY file_name) AS file_passes
FROM ${parsed_lines}
GROUP BY file_name, verdict
