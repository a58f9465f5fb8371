-- One row per normalized fiscal UUID: smallest fecha, then folio, then serie.
SELECT uuid, folio, serie, fecha, total, estatus FROM (
  SELECT upper(trim(uuid, ' 	
')) AS uuid, folio, serie, fecha, total, estatus,
         row_number() OVER (PARTITION BY upper(trim(uuid, ' 	
')) ORDER BY fecha, folio, serie, total, estatus) AS rn
  FROM fiscal_docs) WHERE rn = 1
