"""Models of the log premium. Every pass over the data is a Spark job; the driver holds only coefficients and trees."""
