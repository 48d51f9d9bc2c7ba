-- uses: school_master
-- The schools with exactly one row in the school master.
SELECT * FROM school_master QUALIFY count(*) OVER (PARTITION BY pseudocode) = 1
