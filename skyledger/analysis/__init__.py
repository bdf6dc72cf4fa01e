"""Weather and anomaly analyses built on the hourly fact table and the marts."""
