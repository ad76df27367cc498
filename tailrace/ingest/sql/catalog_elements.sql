-- uses: catalog_pages
WITH elements AS (
    SELECT page_number, is_newest, unnest(stations) AS station,
           generate_subscripts(stations, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS stations FROM catalog_pages)
    WHERE is_well_formed
)
SELECT station ->> 'id' AS id, coalesce(station ->> 'name', '') AS name,
       coalesce(station ->> 'county', '') AS county,
       coalesce(station ->> 'municipality', '') AS municipality,
       'NO' || list_position(list_transform([
           'OSLO|AKERSHUS|ØSTFOLD|BUSKERUD|HEDMARK|OPPLAND|VESTFOLD|TELEMARK|VIKEN|INNLANDET',
           'AGDER|ROGALAND',
           'TRØNDELAG|MØRE OG ROMSDAL',
           'NORDLAND|TROMS|FINNMARK',
           'HORDALAND|SOGN OG FJORDANE|VESTLAND'
       ], lambda counties: regexp_matches(upper(county), counties)), true) AS el_area,
       coalesce((station ->> 'validTo') > '2024-01-01', true) AS is_active,
       page_number, place, is_newest
FROM elements
