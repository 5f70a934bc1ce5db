"""Quality control of lake-monitoring data on Apache Spark."""
