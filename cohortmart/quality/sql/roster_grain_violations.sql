-- Members and terms with several roster rows, or with rows that lack the id, term or entry date.
SELECT
    contact_id, lab_term, count(*) AS row_count,
    count(*) - count(contact_id || lab_term || team_member_created) AS incomplete_rows
FROM roster
GROUP BY contact_id, lab_term
HAVING row_count > 1 OR incomplete_rows > 0
