-- The typed rows of the three bulk feeds.
-- uses: typed_rows
SELECT * FROM typed_rows WHERE row_id IS NOT NULL
