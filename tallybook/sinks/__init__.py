"""Writers for report folders and result tables."""
