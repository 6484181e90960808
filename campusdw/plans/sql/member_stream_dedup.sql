-- needs: masked_members
SELECT DISTINCT * FROM masked_members
