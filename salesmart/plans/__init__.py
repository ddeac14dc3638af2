"""Jobs over a location of raw tables: end-to-end builds, maintenance and reports."""
