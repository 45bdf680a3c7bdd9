"""Column expressions. All except the Avro codec use native Spark functions."""
