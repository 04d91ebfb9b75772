"""Real-time and historical e-commerce dashboards from clickstream data, built on Apache Spark."""

__version__ = "0.1.0"
