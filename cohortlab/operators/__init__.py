"""operators of cohortlab."""
