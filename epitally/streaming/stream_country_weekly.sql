-- needs: country_weekly
SELECT * FROM country_weekly
