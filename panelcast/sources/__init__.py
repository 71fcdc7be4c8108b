"""Input readers and output writers. Paths may be on any file system that Spark supports."""
