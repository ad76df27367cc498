-- uses: dim_el_area
SELECT * FROM dim_el_area
