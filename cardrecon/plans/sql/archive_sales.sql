-- Approved debit sales not yet in history.
SELECT sale_id, kind, sale_date, pay_date, merchant_id, amount_minor, installments, unique_no, auth_code,
       CAST(NULL AS VARCHAR) AS doc_type
FROM card_sales
WHERE kind = 'CDN' AND status = 'ENCONTRADO' AND sale_id NOT IN (SELECT sale_id FROM sale_history WHERE sale_id IS NOT NULL)
