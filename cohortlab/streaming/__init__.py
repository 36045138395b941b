"""streaming of cohortlab."""
