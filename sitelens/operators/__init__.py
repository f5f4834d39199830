"""DataFrame-to-DataFrame operators. They read nothing and write nothing:
callers pass the input DataFrames and decide where results go."""
