"""End-to-end pipelines built from the operators: the batch runner and the service's batches, scripts and exports."""
