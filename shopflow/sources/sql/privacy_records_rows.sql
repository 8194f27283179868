-- All privacy records, unchanged.
SELECT * FROM privacy_records
