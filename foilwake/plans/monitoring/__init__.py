"""Pipeline health monitoring for brokers, stream workers and store agents."""
