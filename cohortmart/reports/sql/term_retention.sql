-- What becomes of each term's members.
-- uses: member_term_history
SELECT
    term,
    count(*) AS members,
    count(*) FILTER (term_sort = list_min(own_terms)) AS first_time,
    count(*) FILTER (list_contains(own_terms, following)) AS continued,
    count(*) FILTER (
        NOT list_contains(own_terms, following) AND list_max(own_terms) > term_sort
    ) AS came_back,
    count(*) FILTER (term_sort = list_max(own_terms)) AS not_seen_again,
    continued / members AS continuation_rate
FROM (
    SELECT
        term, term_sort, list(term_sort) OVER (PARTITION BY contact_id) AS own_terms,
        term_sort + if(term_sort % 10 = 3, 8, 1) AS following
    FROM member_term_history
)
GROUP BY term
