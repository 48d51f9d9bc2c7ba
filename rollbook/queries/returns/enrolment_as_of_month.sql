-- uses: enrolment_rows
-- The table is restated from scratch for every month, and once for a month before all returns.
WITH filings AS (
    SELECT *, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS received_in,
           coalesce(list_sum(list_value(*COLUMNS('^c(pp|\d+)_[bg]$'))), 0) AS pupils
    FROM enroll_returns
), months AS (
    SELECT received_in AS month_start FROM filings UNION SELECT '-infinity'::DATE
), valid AS (
    SELECT DISTINCT ON (month_start, pseudocode, item_group, item_id) *
    FROM months JOIN filings ON received_in <= month_start
    ORDER BY filed_at DESC, return_id DESC
), restated AS (
    SELECT month_start, pseudocode, item_group, item_id, boys + girls AS pupils
    FROM (FROM months JOIN enrolment_rows ON census_year = 2024)
    ANTI JOIN valid USING (month_start, pseudocode, item_group, item_id)
    UNION ALL
    SELECT month_start, pseudocode, item_group, item_id, pupils FROM valid WHERE NOT withdrawn
), totals AS (
    SELECT month_start, state, coalesce(sum(pupils), 0)::BIGINT AS total_enr_24
    FROM (SELECT pseudocode, state, unnest((SELECT list(month_start) FROM months)) AS month_start FROM profile_24)
    LEFT JOIN (FROM restated WHERE item_group = 1 AND item_id BETWEEN 1 AND 4) USING (month_start, pseudocode)
    GROUP BY month_start, state
)
SELECT *, total_enr_24 - lag(total_enr_24) OVER (PARTITION BY state ORDER BY month_start) AS revision
FROM totals
QUALIFY revision IS NOT NULL
