-- The number of current home-school members.
-- uses: flagged_members
SELECT count(*) AS total_ay_members FROM flagged_members WHERE is_home AND is_current
