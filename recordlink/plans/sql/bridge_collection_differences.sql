-- Bridge rows and current documents paired by legacy id, with what agrees (DuckDB).
WITH docs AS (
  SELECT _id, id, userName, location FROM contact_profiles
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, location ASC NULLS FIRST,
                                                      userName ASC NULLS FIRST, id ASC NULLS FIRST) = 1),
first AS (
  SELECT _id, id, userName,
         CASE WHEN starts_with(location, '[') AND json_valid(location) AND json_type(location) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(location, '$[*]'),
                                lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
              THEN json_extract(location, '$[*]')[1] END AS item
  FROM docs)
SELECT b.id AS bridge_id, d._id AS doc_id,
       CASE WHEN d._id IS NULL THEN 'table_only' WHEN b.id IS NULL THEN 'collection_only' ELSE 'both' END AS presence,
       CASE WHEN d._id IS NOT NULL AND b.id IS NOT NULL
            THEN b.social_profile_user_name IS NOT DISTINCT FROM d.userName END AS same_name,
       CASE WHEN d._id IS NOT NULL AND b.id IS NOT NULL
            THEN b.city IS NOT DISTINCT FROM json_extract_string(item, '$.city')
             AND b.country IS NOT DISTINCT FROM json_extract_string(item, '$.country')
             AND b.state IS NOT DISTINCT FROM json_extract_string(item, '$.state')
             AND b.original_location IS NOT DISTINCT FROM json_extract_string(item, '$.default') END AS same_location
FROM contact_social_profile b FULL OUTER JOIN first d ON b.id = d.id
