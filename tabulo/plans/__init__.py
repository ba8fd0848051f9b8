"""Survey-specific plans: the encoding plans of each cohort and the named jobs built on them."""
