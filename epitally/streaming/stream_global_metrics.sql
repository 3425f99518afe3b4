-- needs: global_metrics
SELECT * FROM global_metrics
