"""Model fitting, forecasting and similarity analysis for case curves."""
