"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables, and returns a DataFrame; keyword arguments carry the study years,
parameters and output folders."""
