WITH trimmed AS (
    SELECT *, trim(sale_date, E' \t\r\n') AS day_text,
           [trim(x, E' \t\r\n') FOR x IN [rep_ref, qty, amount]] AS number_texts
    FROM {{raw_txns}}
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trunc(TRY_CAST(x AS DECIMAL(38, 18))) AS BIGINT) END
            FOR x IN number_texts] AS numbers
    FROM trimmed
)
SELECT file_name, pos, arrived_at, numbers[1] AS rep_id,
       nullif(customer, '') AS customer, nullif(country, '') AS country,
       CASE WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND day_text NOT LIKE '%/0000'
            THEN try_strptime(day_text, '%m/%d/%Y')::DATE END AS sale_date,
       nullif(product, '') AS product, numbers[2] AS quantity,
       nullif(currency, '') AS currency, numbers[3] AS total
FROM parsed
