-- Daily reconciliation summary for every sale day (excluded merchant 40009998 and NULL merchants dropped).
SELECT sale_date,
       count(*) AS total_count,
       CAST(coalesce(sum(trunc(amount_minor / 100)), 0) AS BIGINT) AS total_units,
       count(*) FILTER (WHERE status = 'ENCONTRADO') AS approved_count,
       CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE status = 'ENCONTRADO'), 0) AS BIGINT) AS approved_units,
       count(*) FILTER (WHERE status IN ('NO EXISTE', 'PENDIENTE', 'REPROCESO')) AS rejected_count,
       CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE status IN ('NO EXISTE', 'PENDIENTE', 'REPROCESO')), 0) AS BIGINT) AS rejected_units,
       count(*) FILTER (WHERE status = 'PROCESADO') AS reprocessed_count,
       CAST(coalesce(sum(trunc(amount_minor / 100)) FILTER (WHERE status = 'PROCESADO'), 0) AS BIGINT) AS reprocessed_units
FROM card_sales
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (40009998) AND sale_date IS NOT NULL
GROUP BY sale_date
