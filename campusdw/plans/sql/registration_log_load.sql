-- needs: decoded_registrations
SELECT * FROM decoded_registrations
