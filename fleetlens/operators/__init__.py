"""``DataFrame -> DataFrame`` transformations shared by the jobs. Chain them with ``DataFrame.transform``."""
