-- uses: rpt_biggest_changes
SELECT * FROM rpt_biggest_changes
