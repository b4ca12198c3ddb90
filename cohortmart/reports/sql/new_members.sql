-- The number of current home-school members who began this year.
-- uses: flagged_members
SELECT count(*) AS new_members_this_ay FROM flagged_members WHERE is_home AND is_new
