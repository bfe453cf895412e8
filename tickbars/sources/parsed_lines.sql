-- The typed fields of every deal line, and the verdict on it.
WITH typed AS (
    SELECT file_name, line_no, line_text, f, f[1] AS symbol, nullif(f[2], '') AS trade_system,
           try_cast(f[3] AS BIGINT) AS moment,
           if(regexp_full_match(f[3], '[0-9]{17}'), try_strptime(f[3], '%Y%m%d%H%M%S%g'),
              NULL) AS ts,
           if(regexp_full_match(f[4], '[+-]?[0-9]+'), try_cast(f[4] AS BIGINT), NULL) AS deal_id,
           if(regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
              try_cast(f[5] AS DOUBLE), NULL) AS price,
           if(regexp_full_match(f[6], '[+-]?[0-9]+'), try_cast(f[6] AS BIGINT), NULL) AS volume,
           if(regexp_full_match(f[7], '[+-]?[0-9]+'), try_cast(f[7] AS BIGINT), NULL) AS open_pos,
           nullif(f[8], '') AS direction
    FROM (SELECT *, string_split(line_text, ',') AS f FROM tick_lines)
)
SELECT * EXCLUDE (f),
       ts::DATE AS trade_date, date_diff('millisecond', date_trunc('day', ts), ts) AS ms,
       CASE WHEN line_text = '' THEN 'blank'
            WHEN len(f) < 5 THEN 'short'
            WHEN f[3] = 'MOMENT' THEN 'header'
            WHEN length(f[3]) != 17 THEN 'moment_length'
            WHEN ts IS NULL OR year(ts) < 1 THEN 'bad_moment'
            WHEN symbol = '' THEN 'no_symbol'
            WHEN deal_id IS NULL THEN 'bad_id'
            WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
            ELSE 'ok' END AS verdict
FROM typed
