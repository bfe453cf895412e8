-- Each row of "used" with the notice in force for its deal, if any.
SELECT used.*, correction_id, kind IS NOT DISTINCT FROM 'cancel' AS is_cancelled,
       if(kind = 'amend' AND isfinite(new_price), new_price, price) AS amended_price,
       if(kind = 'amend' AND new_volume IS NOT NULL, new_volume, volume) AS amended_volume
FROM used LEFT JOIN (
    SELECT * FROM tick_corrections WHERE kind IN ('cancel', 'amend')
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY correction_id DESC) = 1
) USING (deal_id)
