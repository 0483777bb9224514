-- The ten document rows with the smallest (_id, updatedAt) (DuckDB).
SELECT _id, userName, location, updatedAt FROM contact_profiles
ORDER BY _id, updatedAt, userName, location LIMIT 10
