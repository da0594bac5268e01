"""DataFrame -> DataFrame steps the jobs are assembled from."""
