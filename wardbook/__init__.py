"""Load, validate and analyse a city's service requests on Apache Spark."""
