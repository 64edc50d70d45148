"""Jobs that correct stored historical data when late or recalibrated data arrives."""
