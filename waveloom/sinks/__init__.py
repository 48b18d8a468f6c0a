"""Writers for CSV exports and panel tables."""
