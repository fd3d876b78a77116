"""Price-history analytics and sale forecasting on PySpark."""
