-- Staged sales whose content appears under two or more ids.
SELECT kind, sale_date, merchant_id, amount_minor, installments, trim(unique_no) AS unique_no,
       trim(auth_code) AS auth_code, count(*) AS copies, min(sale_id) AS first_sale_id,
       list_sort(list_distinct(list(file_name))) AS file_names
FROM card_sales
GROUP BY kind, sale_date, merchant_id, amount_minor, installments, trim(unique_no), trim(auth_code)
HAVING count(*) >= 2
