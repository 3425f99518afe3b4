-- needs: top_countries
SELECT * FROM top_countries
