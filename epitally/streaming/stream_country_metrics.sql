-- needs: country_metrics
SELECT * FROM country_metrics
