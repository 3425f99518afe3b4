-- needs: continent_weekly
SELECT * FROM continent_weekly
