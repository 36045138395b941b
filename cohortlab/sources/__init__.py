"""sources of cohortlab."""
