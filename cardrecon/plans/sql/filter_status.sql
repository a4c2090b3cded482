-- Rejected credit sales of 2025-12-20.
SELECT sale_id, status
FROM card_sales
WHERE upper(status) IN ('NO EXISTE', 'PENDIENTE', 'REPROCESO') AND kind = 'CCN' AND sale_date = DATE '2025-12-20'
