"""End-to-end jobs. Most take a SparkSession and a directory of extracts, and return a DataFrame."""
