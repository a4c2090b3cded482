-- Accounting class of each closed sale's document type.
SELECT sale_id, kind, doc_type,
       CASE WHEN kind = 'CCN' THEN CASE WHEN coalesce(doc_type, 'Z5') IN ('Z5', 'ZA') THEN coalesce(doc_type, 'Z5') ELSE 'ZB' END
            WHEN kind = 'CDN' THEN CASE WHEN coalesce(doc_type, 'Z5') = 'ZC' THEN 'ZA' ELSE coalesce(doc_type, 'Z5') END
       END AS doc_class
FROM sale_history
