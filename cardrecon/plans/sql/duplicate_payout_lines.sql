-- Settlement ids stored more than once and whether all copies are identical.
SELECT settlement_id, count(*) AS copies,
       count(DISTINCT (kind, merchant_id, parent_merchant_id, process_date, sale_date, pay_date, amount_minor, unique_no,
                       auth_code, installment_no, installments, retention_code, file_name, loaded_at)) = 1 AS identical
FROM payout_history
GROUP BY settlement_id
HAVING count(*) > 1
