-- Latest sale day before 2025-12-20 still holding unclosed sales.
SELECT max(sale_date) AS open_day, max(sale_date) IS NOT NULL AS has_open
FROM card_sales
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (40009998)
  AND status IN ('NO EXISTE', 'PENDIENTE', 'ENCONTRADO', 'REPROCESO')
  AND sale_date < DATE '2025-12-20'
