"""File readers and writers. Paths may be on any file system that Spark supports.

Writers take a folder and overwrite only their own named output inside it.
"""
