"""End-to-end plans: the monthly billing run and the reports built on it."""
