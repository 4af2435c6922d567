-- The typed lines of the postal directory.
-- uses: typed_offices
SELECT * EXCLUDE (issue_id) FROM typed_offices WHERE issue_id IS NULL
