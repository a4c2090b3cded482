-- Net and gross commission of each staged payout line.
SELECT settlement_id,
       CAST(CAST(amount_minor AS DECIMAL(20, 0)) / 100 *
            CASE kind WHEN 'LCN' THEN 0.0090 WHEN 'LDN' THEN 0.0058 ELSE 0 END AS DECIMAL(24, 6)) AS net_commission,
       CAST(CAST(CAST(amount_minor AS DECIMAL(20, 0)) / 100 *
            CASE kind WHEN 'LCN' THEN 0.0090 WHEN 'LDN' THEN 0.0058 ELSE 0 END AS DECIMAL(24, 6)) * 1.19
            AS DECIMAL(28, 8)) AS gross_commission
FROM payouts
