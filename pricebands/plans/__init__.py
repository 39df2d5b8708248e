"""Named jobs over the price tables.

Each job takes the Spark session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that write output
take or create the output folder and return what they wrote.
"""
