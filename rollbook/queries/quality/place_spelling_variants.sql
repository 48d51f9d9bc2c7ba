-- uses: profile_rows
WITH spellings AS (
    SELECT names, count(*) AS profile_rows,
           [regexp_extract_all(upper(replace(name, '&', 'and')), '[\pL\pM\pN]') FOR name IN names] AS letters
    FROM (SELECT unnest([[state], [state, district], [state, district, block]]) AS names FROM profile_rows)
    WHERE len([name FOR name IN names IF name <> '']) = len(names)
    GROUP BY names
)
SELECT ['state', 'district', 'block'][len(names)] AS place_level,
       names[1] AS state, names[2] AS district, names[3] AS block, profile_rows,
       first_value(names[-1]) OVER (PARTITION BY letters ORDER BY pooled DESC, names[-1]) AS usual_name
FROM (SELECT *, sum(profile_rows) OVER (PARTITION BY letters, names[-1]) AS pooled FROM spellings)
QUALIFY names[-1] <> usual_name
