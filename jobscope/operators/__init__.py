"""DataFrame-to-DataFrame operators of the job-market analytics."""
