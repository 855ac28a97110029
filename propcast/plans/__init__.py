"""Jobs: each takes a SparkSession and the folder holding the stored tables and
returns the DataFrame a user asks for.  Pipelines that write reports take an
output folder as well."""
