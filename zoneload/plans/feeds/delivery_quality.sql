-- uses: bulk_rows
WITH timed AS (
    SELECT *, CASE WHEN reason IS NULL THEN txn_day END AS scored_day,
           make_timestamp(epoch_us(received_at))::DATE - scored_day AS delay
    FROM bulk_rows
)
SELECT feed, source_file, count(*) AS total_rows, count(scored_day) AS scored_rows,
       count(*) - count(valid_pincode) AS bad_pincodes, count(*) - count(txn_day) AS bad_dates,
       sum(if(feed = 'enrolment', 3, 2) - list_count(numbers))::BIGINT AS zeroed_counts,
       count(*) - count(clean_state) AS no_state,
       count(*) FILTER (delay > 7) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       min(scored_day) AS first_day, max(scored_day) AS last_day
FROM timed
GROUP BY feed, source_file
