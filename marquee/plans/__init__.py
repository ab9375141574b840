"""Jobs: each reads a warehouse folder, runs operators with the run parameters,
writes what the job owns, and returns its result as a DataFrame."""
