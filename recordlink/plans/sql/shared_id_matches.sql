-- Mapping rows, documents and bridge rows sharing one id (DuckDB).
SELECT m.id, m.enriched_contact_id, d._id AS doc_id, d.userName, b.social_profile_id, b.social_profile_user_name
FROM contact_mapping m JOIN contact_profiles d ON m.id = d.id JOIN contact_social_profile b ON m.id = b.id
