-- Coupon of each staged sale: valid unique number (zeros kept), else the auth code.
SELECT sale_id, sale_date,
       CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN trim(unique_no)
            ELSE nullif(trim(auth_code), '') END AS coupon,
       CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN kind ELSE 'CAJA' END AS coupon_source
FROM card_sales
WHERE CASE WHEN regexp_matches(trim(unique_no), '^[0-9]*[1-9][0-9]*$') THEN trim(unique_no)
           ELSE nullif(trim(auth_code), '') END IS NOT NULL
