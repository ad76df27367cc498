-- uses: declared_checks, check_failure_details
SELECT model, column_name, check_name,
       if(check_name = 'not_null', coalesce(sum(row_count), 0), count(row_count))::BIGINT
           AS failures,
       count(row_count) = 0 AS passed
FROM declared_checks
LEFT JOIN check_failure_details USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
