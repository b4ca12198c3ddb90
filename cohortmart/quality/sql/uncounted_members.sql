-- Home-school members with a term this year whom the membership KPIs leave out.
-- uses: enrolments, flagged_members, member_term_history
SELECT
    contact_id, last_term, school_1, school_2,
    CASE
        WHEN contact_id IN (SELECT contact_id FROM member_term_history WHERE term_sort >= 20263)
            THEN 'enrolled for a later year'
        WHEN NOT is_current THEN 'term is spelled differently'
        WHEN trim(school_1, ' ') ILIKE 'metro %' THEN 'school name is padded'
        WHEN trim(school_2, ' ') ILIKE 'metro %' THEN 'home school is listed second'
        ELSE 'latest row names another school or none'
    END AS reason
FROM flagged_members AS member
WHERE (is_home AND is_current) IS NOT TRUE AND EXISTS (
    SELECT 1
    FROM enrolments AS entry,
        unnest([entry.school_1, entry.school_2, member.school_1, member.school_2]) AS named (school)
    WHERE entry.contact_id = member.contact_id AND entry.term_sort BETWEEN 20253 AND 20262
        AND trim(named.school, ' ') ILIKE 'metro %'
)
