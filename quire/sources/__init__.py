"""Reading and writing the jobs' inputs, staging areas and results."""
