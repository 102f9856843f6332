"""Column expressions that implement the business rules. All are native Spark expressions."""
