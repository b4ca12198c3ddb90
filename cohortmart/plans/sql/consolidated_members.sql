-- Each member beside the person whom records of one name and shared addresses add up to.
-- uses: member_dim, email_claims, ordered_enrolments, activity
WITH RECURSIVE named AS (
    SELECT contact_id, email, lower(full_name) AS name
    FROM email_claims JOIN member_dim USING (contact_id)
    WHERE email <> '' AND full_name <> ''
), reached (contact_id, other) AS (
    SELECT contact_id, contact_id FROM member_dim
    UNION
    SELECT reached.contact_id, twin.contact_id
    FROM reached JOIN named ON named.contact_id = other JOIN named AS twin USING (email, name)
), survivors AS (
    SELECT contact_id, min(other) AS survivor_id, count(*) AS contact_records
    FROM reached GROUP BY contact_id
), people AS (
    SELECT
        survivor_id,
        first(entry ORDER BY term_sort, team_member_created, tie_order) AS oldest,
        first(entry ORDER BY term_sort DESC, team_member_created DESC, tie_order) AS newest
    FROM ordered_enrolments AS entry JOIN survivors USING (contact_id)
    GROUP BY survivor_id
), facts AS (
    SELECT survivor_id, count(*) AS records
    FROM activity JOIN survivors ON student_id = contact_id GROUP BY survivor_id
)
SELECT
    contact_id, survivor_id, contact_records, oldest.lab_term AS first_term,
    newest.lab_term AS last_term, oldest.team_member_created AS join_date, newest.school_1,
    coalesce(records, 0) AS activity_records
FROM survivors JOIN people USING (survivor_id) LEFT JOIN facts USING (survivor_id)
