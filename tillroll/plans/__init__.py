"""Jobs: each takes the Spark session and the folder of landed tables."""
