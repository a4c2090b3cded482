-- Share of each merchant's staged sales that reconciled.
SELECT merchant_id,
       count(*) AS sales,
       count(*) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')) AS approved,
       count(*) FILTER (WHERE status IN ('NO EXISTE', 'PENDIENTE', 'REPROCESO')) AS rejected,
       CAST(count(*) FILTER (WHERE status IN ('ENCONTRADO', 'PROCESADO')) AS DOUBLE) / count(*) AS rate
FROM card_sales
GROUP BY merchant_id
