-- uses: priority_report
SELECT pincode, row_number() OVER (ORDER BY z_score DESC, pincode)::INT AS "position",
       district, state, z_score, severity, Criticality_Index
FROM priority_report JOIN score_pincodes USING (pincode)
