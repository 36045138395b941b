"""functions of cohortlab."""
