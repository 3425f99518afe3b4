"""Summary, export and change history jobs for the typed archive of country reports."""
