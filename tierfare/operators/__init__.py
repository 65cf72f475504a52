"""DataFrame-to-DataFrame operators that the billing jobs are built from."""
