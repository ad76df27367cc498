SELECT 'NO' || omrnr AS el_area, omrnr AS area_number,
       trim(regexp_extract(beskrivelse, '^[^.]*'), ' ') AS area_name,
       beskrivelse AS area_description
FROM areas_elspot
