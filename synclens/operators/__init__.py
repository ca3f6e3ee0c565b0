"""General relational building blocks used by the monitoring and star jobs."""
