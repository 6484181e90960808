-- needs: member_profile
-- The profile of the newest member load day.
SELECT * FROM profile_all WHERE dt = (SELECT max(dt) FROM members)
