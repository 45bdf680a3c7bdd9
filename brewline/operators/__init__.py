"""DataFrame transformations shared by the batch jobs, the streams and the reports."""
