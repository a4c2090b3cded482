-- Career, document and due-date fields of each attempt's JSON response.
SELECT attempt_id, nullif(CASE WHEN json_type(e, '$.CARRERA') = 'VARCHAR' THEN json_extract_string(e, '$.CARRERA') END, '') AS career, nullif(CASE WHEN json_type(e, '$.NOMBRE_CARRERA') = 'VARCHAR' THEN json_extract_string(e, '$.NOMBRE_CARRERA') END, '') AS career_name, nullif(CASE WHEN json_type(e, '$.TIPO_DOCUMENTO') = 'VARCHAR' THEN json_extract_string(e, '$.TIPO_DOCUMENTO') END, '') AS doc_kind,
       CASE WHEN regexp_matches(nullif(CASE WHEN json_type(e, '$.FECHA_VENCIMIENTO') = 'VARCHAR' THEN json_extract_string(e, '$.FECHA_VENCIMIENTO') END, ''), '^[0-9]{8}$') THEN try_strptime(nullif(CASE WHEN json_type(e, '$.FECHA_VENCIMIENTO') = 'VARCHAR' THEN json_extract_string(e, '$.FECHA_VENCIMIENTO') END, ''), '%Y%m%d')::DATE END AS due_date,
       list_filter(list_transform(string_split(nullif(CASE WHEN json_type(e, '$.TEXTO_EXPLICATIVO') = 'VARCHAR' THEN json_extract_string(e, '$.TEXTO_EXPLICATIVO') END, ''), '|'), lambda x: trim(x)), lambda x: x <> '')[1] AS doc_code
FROM (SELECT attempt_id, CASE WHEN json_valid(response) THEN CASE json_type(response, '$.data') WHEN 'ARRAY' THEN json_extract(response, '$.data[0]') WHEN 'OBJECT' THEN json_extract(response, '$.data') END END AS e FROM coupon_attempts)
