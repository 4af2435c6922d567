-- uses: feed_rows, matched_pincodes
SELECT (SELECT count(*) FROM feed_rows) AS feed_rows,
       (SELECT count(*) FROM valid_records) AS scored_rows,
       (SELECT count(*) FROM postal_directory) AS directory_rows,
       (SELECT count(*) FROM build_geo_master) AS master_rows,
       (SELECT count(*) FROM score_pincodes) AS scored_pincodes,
       (SELECT count(*) FROM matched_pincodes) AS matched_pincodes,
       (SELECT max(Nt) FROM monthly_load) AS max_nt,
       EXISTS (FROM matched_pincodes) AS reports_allowed
