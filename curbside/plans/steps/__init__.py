"""Individual load and report steps, exposed as standalone jobs for debugging and benchmarking."""
