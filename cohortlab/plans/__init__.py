"""plans of cohortlab."""
