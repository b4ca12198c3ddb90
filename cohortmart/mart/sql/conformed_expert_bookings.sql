-- Well-formed export rows of all years, in the column order of the stored bookings.
-- uses: screened_expert_rows
SELECT * FROM expert_bookings WHERE false
UNION ALL
SELECT
    unique_id, student_name, student_email, student_status, primary_school_college,
    try_cast(graduation_year AS INTEGER), venture_name, short_venture_description, agenda,
    full_name_from_expert_from_slot, primary_vertical_from_expert_from_slot,
    university_affiliation_from_expert_2_from_slot, expert_type_from_expert_from_slot,
    created, start_local_from_slot, try_cast(minutes AS INTEGER), location_from_slot, academic_year
FROM screened_expert_rows
WHERE NOT rejected
