-- uses: join_seasonal_bands
SELECT *,
       CASE WHEN fill_pct <= hist_min_fill_pct THEN 'historic_low'
            WHEN fill_pct::DECIMAL(18, 2) < hist_median_fill_pct::DECIMAL(18, 2) - 10
                THEN 'below_normal'
            WHEN fill_pct::DECIMAL(18, 2) <= hist_median_fill_pct::DECIMAL(18, 2) + 10
                THEN 'normal'
            WHEN fill_pct < hist_max_fill_pct THEN 'above_normal'
            ELSE 'historic_high'
       END AS fill_status
FROM join_seasonal_bands
