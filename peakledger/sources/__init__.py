"""Reading raw inputs and storing results."""
