"""Build, audit and analyse a municipality-by-month feature table on Apache Spark."""
