-- Mapping rows, bridge rows and join rows per enriched contact (DuckDB).
WITH m AS (SELECT enriched_contact_id, count(*) AS mapping_rows FROM contact_mapping
           WHERE enriched_contact_id IS NOT NULL GROUP BY 1),
b AS (SELECT enriched_contact_id, count(*) AS n FROM contact_social_profile GROUP BY 1)
SELECT m.enriched_contact_id, CAST(m.mapping_rows AS BIGINT) AS mapping_rows,
       CAST(coalesce(b.n, 0) AS BIGINT) AS bridge_rows, CAST(m.mapping_rows * coalesce(b.n, 0) AS BIGINT) AS join_rows
FROM m LEFT JOIN b ON m.enriched_contact_id = b.enriched_contact_id
