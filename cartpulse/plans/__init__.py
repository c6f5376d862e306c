"""Batch jobs.  Each module holds DataFrame-to-DataFrame plans, the job
functions that read a data folder and run them, and the reference SQL the
tests compare them with."""
