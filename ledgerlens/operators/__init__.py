"""DataFrame-to-DataFrame building blocks of the bank workload."""
