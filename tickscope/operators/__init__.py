"""DataFrame -> DataFrame operators, one module per area of the market jobs."""
