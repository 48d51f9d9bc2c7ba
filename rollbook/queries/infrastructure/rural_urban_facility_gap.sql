-- uses: school_master
WITH shares AS (
    SELECT rural_urban_label, flag[5:] AS amenity, count(*) AS schools, sum(present)::BIGINT AS schools_with,
           schools_with / schools * 100 AS pct_schools
    FROM school_master UNPIVOT (present FOR flag IN (has_library, has_playground, has_comp_lab))
    GROUP BY rural_urban_label, amenity
)
SELECT own.*, urban.pct_schools - own.pct_schools AS gap_to_urban
FROM shares own LEFT JOIN shares urban ON urban.amenity = own.amenity AND urban.rural_urban_label = 'Urban'
