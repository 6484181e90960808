-- needs: masked_members
SELECT * FROM masked_members
