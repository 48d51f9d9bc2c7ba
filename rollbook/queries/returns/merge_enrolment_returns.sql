-- uses: restated_enrolment
SELECT pseudocode, item_group, item_id, return_id, boys::BIGINT AS enr_boys, girls::BIGINT AS enr_girls
FROM restated_enrolment
