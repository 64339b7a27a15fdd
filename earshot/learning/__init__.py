"""Models fitted to the reviews. All training runs on Spark; only coefficients are collected to the driver."""
