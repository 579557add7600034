"""Model fitting. Rows stay on the executors; only model-sized aggregates and parameters are collected to the driver."""
