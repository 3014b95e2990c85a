"""Data quality: rules with quarantine and metrics, schema checks, payload checks, audits and profiles."""
