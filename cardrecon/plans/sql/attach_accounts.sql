-- Closed sales with merchant and offset ledger accounts.
WITH c AS (
  SELECT sale_id, kind, merchant_id,
         CASE WHEN kind = 'CCN' THEN CASE WHEN coalesce(doc_type, 'Z5') IN ('Z5', 'ZA') THEN coalesce(doc_type, 'Z5') ELSE 'ZB' END
              WHEN kind = 'CDN' THEN CASE WHEN coalesce(doc_type, 'Z5') = 'ZC' THEN 'ZA' ELSE coalesce(doc_type, 'Z5') END
         END AS doc_class
  FROM sale_history),
acc AS (SELECT * FROM (VALUES ('ZA', '41010001'), ('ZB', '41010002'), ('Z5', '41010005')) t(doc_class, offset_account))
SELECT c.sale_id, c.kind, c.doc_class, c.merchant_id, m.name AS merchant_name, m.bank, m.bank_account,
       coalesce(m.gl_account, CASE WHEN c.kind = 'CCN' THEN '11019999' END) AS merchant_account, acc.offset_account
FROM c LEFT JOIN merchants m ON c.merchant_id = m.merchant_id LEFT JOIN acc ON c.doc_class = acc.doc_class
