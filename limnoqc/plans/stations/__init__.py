"""Station coordinates and clustering of nearby stations into sites."""
