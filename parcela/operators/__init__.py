"""DataFrame -> DataFrame building blocks of the cleaning and reporting jobs."""
