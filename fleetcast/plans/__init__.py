"""End-to-end jobs over the stored tables. Each job takes a SparkSession and the folder
holding the tables and returns a DataFrame; the SQL constants beside some jobs state the
same result for DuckDB over the tables and serve as tests."""
