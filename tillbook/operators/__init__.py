"""DataFrame steps of the job; each is a plain ``DataFrame -> DataFrame`` function."""
