"""Jobs that profile, publish and load the boats' recorded CSV logs."""
