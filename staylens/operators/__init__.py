"""DataFrame-to-DataFrame building blocks used by the reports and jobs."""
